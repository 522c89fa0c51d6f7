"""Loading an event feed as it arrives, each event once.

Feeds repeat events. Which ids were seen is kept in the stream's state, one
small row for each id, so a batch is compared with everything before it
without reading any of it again. The first delivery of an id is kept, in order
of file and line. Every batch writes its tables under its own number, and a
repeated batch replaces what it wrote: a job that is stopped anywhere and
started again with the same checkpoint neither loses nor repeats an event.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.sources.event_json import conform_fixed, is_json_object
from eventlens.streaming.logs import read_written, state_partitions

LINE = "file STRING, line_no BIGINT, text STRING"
STATUSES = ["bad", "repeat", "new"]
TALLY = "file STRING, lines BIGINT, bad_lines BIGINT, repeats BIGINT, new_events BIGINT"


def _first_delivery(key, batches, state):
    """Rows of one id: the first in order of file and line is new if the id was
    not seen before. Only that row is held while the others pass."""
    first = None
    for rows in batches:
        rows = rows if first is None else pd.concat([first, rows])
        rows = rows.sort_values(["file", "line_no"], kind="stable")
        first, others = rows.iloc[:1], rows.iloc[1:]
        if len(others):
            yield others.assign(text=None, status="repeat")[["file", "line_no", "text", "status"]]
    if first is not None:
        seen = state.exists
        state.update((True,))
        yield first.assign(status="repeat" if seen else "new")[["file", "line_no", "text", "status"]]


def event_id(text: str = "text"):
    """The text under an object's top-level key ``id``, the last one if it is
    repeated; null for anything but text."""
    found = F.from_json(text, "id variant")["id"]
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Streaming ``lines`` (file, line_no, text) with their ``status``: bad (not
    one JSON object), repeat (its id was delivered before) or new. Lines
    without an id are always new."""
    known = lines.select("file", F.col("line_no").cast("bigint").alias("line_no"), "text", is_json_object(F.col("text")).alias("good"))
    known = known.withColumn("id", F.when(F.col("good"), event_id()))
    alone = known.where("id is null").select("file", "line_no", "text", F.when(F.col("good"), "new").otherwise("bad").alias("status"))
    first = known.where("id is not null").groupBy("id").applyInPandasWithState(
        _first_delivery, f"{LINE}, status STRING", "seen BOOLEAN", "append", GroupStateTimeout.NoTimeout
    )
    return first.union(alone)


def feed_writer(output: str):
    """A ``foreachBatch`` function that writes a batch's new events with the
    nested event schema, its bad lines, and its tally per file."""

    def write(batch: DataFrame, batch_id: int) -> None:
        place = lambda table: os.path.join(output, table, f"batch={batch_id}")
        batch = batch.persist()
        try:
            conform_fixed(batch.where("status = 'new'")).write.mode("overwrite").parquet(place("events"))
            batch.where("status = 'bad'").select("file", "line_no", "text").write.mode("overwrite").parquet(place("bad_lines"))
            counts = [F.count_if(F.col("status") == s) for s in STATUSES]
            tally = batch.groupBy("file").agg(F.count("*"), *counts).toDF(*(c.split()[0] for c in TALLY.split(", ")))
            tally.write.mode("overwrite").parquet(place("tally"))
        finally:
            batch.unpersist()

    return write


def start_event_feed(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start loading streaming ``lines`` (file, line_no, text), which arrive in
    order of file. Events go to ``<output>/events``, lines that are not one
    JSON object to ``<output>/bad_lines`` and counts to ``<output>/tally``."""
    writer = (
        judged_lines(lines)
        .writeStream.outputMode("append")
        .foreachBatch(feed_writer(output))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    with state_partitions(spark, partitions):
        return writer.start()


def read_feed_tally(spark: SparkSession, output: str) -> DataFrame:
    """Per file, its lines, bad lines, repeated events and new events."""
    tally = read_written(spark, os.path.join(output, "tally"), TALLY)
    names = [c.split()[0] for c in TALLY.split(", ")]
    return tally.groupBy("file").agg(*(F.sum(n).alias(n) for n in names[1:]))
