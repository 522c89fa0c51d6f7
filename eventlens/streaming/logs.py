"""Structured Streaming jobs over log files as they arrive.

A job's ``source`` is a folder that receives text files, each of them one
micro-batch, or a stream of lines (file, arrived_at, line_no, line), such as a
stored table to which deliveries are added. All jobs keep their progress and
state in a checkpoint folder, so a stopped job resumes where it left off
without losing or recounting lines. A job's output folder belongs to it:
every sink write goes to a sub-folder keyed by batch id, and a replayed
batch replaces only the sub-folder the job itself wrote for that id.

Jobs
----
``start_tag_count_stream``
    Per file and tag: the count in that file next to the tag's running total
    since the start; tags absent from a file give no row but keep their
    totals. Writes each batch as text lines ``(tag,(batch_count,total_count))``
    and as rows of a Parquet table; writes nothing for batches without good
    lines.
``start_bad_line_stream``
    Sets lines that do not parse aside, with file and line number.
``start_running_tag_counts``
    Total good lines per tag since the start; nothing expires.
``start_tag_minute_counts``
    Good lines per tag and minute of the line's own time, late lines
    included (no watermark, so no line is dropped for lateness).

Results of the aggregating jobs are written in *update* mode: each batch
writes only the groups it changed, under ``batch=<id>``, and
``latest_per_key`` reads the current value of every group. That keeps the
per-batch write proportional to the batch, not to the whole state.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.functions import log_fields, minute_of
from eventlens.sources.files import number_lines, stream_line_files

TAG_COUNT_SCHEMA = "file STRING, tag INT, batch_count BIGINT, total_count BIGINT"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TAG_TOTALS_STATE = "tags ARRAY<INT>, totals ARRAY<BIGINT>"
# Tags that share a state row: those equal but for their last 8 bits.
TAG_BITS = 8


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stream with ``partitions`` state partitions.

    A streaming query copies the session's settings when it starts and keeps
    its state partition count in its checkpoint for good, so the setting is
    applied only around ``start()`` and restored afterwards. Size it to the
    expected batch volume: a handful for small deliveries, thousands on a
    large cluster. ``None`` keeps the session's value.
    """
    if partitions is None:
        yield
        return
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def parsed_log_stream(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming lines with their ``file`` and ``arrived_at`` and the parsed
    ``time, message, tag, good`` columns."""
    lines = source if isinstance(source, DataFrame) else stream_line_files(spark, source, "line", files_per_batch)
    return lines.withColumns(log_fields("line"))


PRE_COUNT_SCHEMA = "bucket BIGINT, tag INT, file STRING, lines BIGINT, arrived_at TIMESTAMP"


def _pre_counter():
    """A stateless map-side combine for the lines of one input partition:
    one row per (bucket, tag, file) with its number of lines. Built as a
    nested function so it is shipped to Python workers by value."""

    def pre_count(batches):
        parts = []
        for pdf in batches:
            if len(pdf):
                parts.append(
                    pdf.groupby(["bucket", "tag", "file"], sort=False)
                    .agg(lines=("tag", "size"), arrived_at=("arrived_at", "min"))
                    .reset_index()
                )
        if not parts:
            return
        combined = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        if len(parts) > 1:
            combined = (
                combined.groupby(["bucket", "tag", "file"], sort=False)
                .agg(lines=("lines", "sum"), arrived_at=("arrived_at", "min"))
                .reset_index()
            )
        combined["lines"] = combined["lines"].astype("int64")
        yield combined[["bucket", "tag", "file", "lines", "arrived_at"]]

    return pre_count


def _bucket_updater():
    """The state update for one bucket of tags, built as a nested function so
    it is shipped to Python workers by value and needs only pandas there."""

    def update_bucket(key, batches, state):
        # pre-counted rows of this batch for the bucket's tags: add them up
        # per (file, tag), order files by arrival then name, and advance each
        # tag's total
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        per = (
            rows.groupby(["tag", "file"], sort=False)
            .agg(batch_count=("lines", "sum"), arrived_at=("arrived_at", "min"))
            .reset_index()
            .sort_values(["arrived_at", "file"], kind="stable")
        )
        per["batch_count"] = per["batch_count"].astype("int64")
        if state.exists:
            known_tags, known_totals = state.get
            known = pd.Series(list(known_totals), index=list(known_tags), dtype="int64")
        else:
            known = pd.Series([], dtype="int64")
        before = per["tag"].map(known).fillna(0).astype("int64")
        per["total_count"] = before + per.groupby("tag")["batch_count"].cumsum().astype("int64")
        latest = per.groupby("tag")["total_count"].max()
        merged = latest.combine_first(known).astype("int64") if len(known) else latest
        state.update(([int(t) for t in merged.index], [int(n) for n in merged.values]))
        yield per[["file", "tag", "batch_count", "total_count"]]

    return update_bucket


def tag_counts_with_totals_stream(parsed: DataFrame) -> DataFrame:
    """Streaming rows ``file, tag, batch_count, total_count`` for the tags of
    each batch, with running totals kept in the state store.

    Lines are first counted per (tag, file) inside each input partition by a
    stateless ``mapInPandas`` step, so the shuffle into the state update
    carries one row per tag and file per partition, never a hot tag's lines.
    A state row holds the totals of up to 256 neighbouring tags, so each
    batch makes one vectorised call per such range it touches rather than one
    per tag, and the number of state rows, not their size, grows with the tags.
    """
    return (
        parsed.filter("good")
        .select(
            F.shiftright("tag", TAG_BITS).cast("bigint").alias("bucket"),
            "tag",
            "file",
            "arrived_at",
        )
        .mapInPandas(_pre_counter(), PRE_COUNT_SCHEMA)
        .groupBy("bucket")
        .applyInPandasWithState(
            _bucket_updater(),
            outputStructType=TAG_COUNT_SCHEMA,
            stateStructType=TAG_TOTALS_STATE,
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def tag_count_lines(counts: DataFrame) -> DataFrame:
    """Text lines ``(tag,(batch_count,total_count))``."""
    return counts.select(
        F.format_string("(%d,(%d,%d))", "tag", "batch_count", "total_count").alias("value")
    )


def tag_count_writer(output: str, text_files: int = 1, prefix: str = "batch", suffix: str = "txt"):
    """A ``foreachBatch`` function writing each batch of tag counts twice:
    as text lines ``(tag,(batch_count,total_count))`` in ``text_files`` part
    files under ``<output>/text/<prefix>-<batch id>.<suffix>/``, and as rows
    under ``<output>/counts/batch=<batch id>/``. Batches without rows write
    nothing; a replayed batch replaces what the writer wrote for its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # cached so that the emptiness check and both writes compute each
        # partition of the stateful result once
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            batch.write.mode("overwrite").parquet(os.path.join(output, "counts", f"batch={batch_id}"))
            tag_count_lines(batch).coalesce(text_files).write.mode("overwrite").text(
                os.path.join(output, "text", f"{prefix}-{batch_id}.{suffix}")
            )
        finally:
            batch.unpersist()

    return write


def start_tag_count_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    text_files: int = 1,
    partitions: int | None = None,
    text_prefix: str = "batch",
    text_suffix: str = "txt",
) -> StreamingQuery:
    """Start the per-file tag count job. ``trigger`` is passed to
    ``DataStreamWriter.trigger`` (``{"processingTime": "5 seconds"}`` by
    default; ``{"availableNow": True}`` drains the folder and stops).

    Each batch's text lines go to ``<output>/text/<text_prefix>-<batch
    id>.<text_suffix>/`` in ``text_files`` part files; its rows go to
    ``<output>/counts/batch=<batch id>/``."""
    counts = tag_counts_with_totals_stream(parsed_log_stream(spark, source))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(tag_count_writer(output, text_files, text_prefix, text_suffix))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    with state_partitions(spark, partitions):
        return writer.start()


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job has written below ``path``; no rows if it wrote nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_tag_counts(spark: SparkSession, output: str) -> DataFrame:
    """All rows written by the per-file tag count job; none if no line was
    good so far."""
    written = read_written(spark, os.path.join(output, "counts"), TAG_COUNT_SCHEMA)
    return written.select("file", "tag", "batch_count", "total_count")


def start_bad_line_stream(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Set the lines that do not parse aside, with file and line number, as
    Parquet under ``<output>/batch=<id>``. The job keeps no state, so
    ``files_per_batch=None`` (every waiting file in one batch) gives the same
    rows with fewer batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumns(log_fields("line"))
        bad = parsed.where("not good") if "line_no" in batch.columns else number_lines(parsed, keep=~F.col("good"))
        bad = bad.select("file", F.col("line_no").cast("bigint").alias("line_no"), "line")
        bad.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    lines = source if isinstance(source, DataFrame) else stream_line_files(spark, source, "line", files_per_batch)
    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )


def read_bad_lines(spark: SparkSession, output: str) -> DataFrame:
    """All lines set aside so far."""
    written = read_written(spark, output, "file STRING, line_no BIGINT, line STRING")
    return written.select("file", "line_no", "line")


def write_updates(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    return write


def start_update_stream(
    aggregated: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Run an aggregating stream in update mode, writing each batch's changed
    groups under ``batch=<id>``."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_updates(output))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    with state_partitions(aggregated.sparkSession, partitions):
        return writer.start()


def _snapshots(output: str) -> str:
    return output.rstrip("/") + "-snapshots"


def _latest_snapshot(spark: SparkSession, output: str) -> int:
    """The last batch that a finished snapshot holds, -1 without one."""
    finished = read_written(spark, f"{_snapshots(output)}/finished", "upto BIGINT")
    return finished.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]


def _latest(spark: SparkSession, output: str, keys: list[str], values: list[str], upto: int | None = None) -> DataFrame:
    """Each group's values and the batch that set them, up to batch ``upto``."""
    before = _latest_snapshot(spark, output)
    batch = F.col("batch").cast("bigint")
    updates = spark.read.parquet(output).where((batch > before) & (batch <= (2**62 if upto is None else upto))).withColumn("batch", batch)
    if before >= 0:
        updates = updates.unionByName(spark.read.parquet(f"{_snapshots(output)}/upto-{before}"))
    return updates.groupBy(*keys).agg(F.max_by(F.struct("batch", *values), "batch").alias("_latest")).select(*keys, "_latest.*")


def latest_per_key(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of each group: that of the latest snapshot, if there is
    one, unless a later batch changed the group. The row of a group's latest
    batch is picked with a partially aggregated ``max_by``."""
    return _latest(spark, output, keys, values).drop("batch")


def take_snapshot(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> int:
    """Store the current value of each group, so that reading costs one row
    per group and the batches since, however many there were. Returns the last
    batch in it.

    The snapshot counts once its number is added to the list of finished ones,
    a single committed write: stopped at any time, readers go on with the one
    before, and the next call writes it anew. No update is removed. A running
    job may go on writing; call it from one place at a time.
    """
    before = _latest_snapshot(spark, output)
    last = spark.read.parquet(output).select(F.max(F.col("batch").cast("bigint"))).first()[0]
    upto = (last or 0) - 1  # the last batch may still be on its way
    if upto <= before:
        return before
    _latest(spark, output, keys, values, upto).write.mode("overwrite").parquet(f"{_snapshots(output)}/upto-{upto}")
    spark.range(1).select(F.lit(upto).cast("bigint").alias("upto")).write.mode("append").parquet(f"{_snapshots(output)}/finished")
    return upto


def start_running_tag_counts(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running total of good lines per tag since the stream started."""
    totals = (
        parsed_log_stream(spark, source)
        .filter("good")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("total_count"))
    )
    return start_update_stream(totals, output, checkpoint, trigger, partitions)


def read_running_tag_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["tag"], ["total_count"])


def start_tag_minute_counts(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Good lines per tag and minute of the line's own time; late lines
    update their minute whenever they arrive. ``files_per_batch=None`` lets
    one batch take every file waiting."""
    counts = (
        parsed_log_stream(spark, source, files_per_batch)
        .filter("good")
        .groupBy(minute_of("time").alias("minute"), "tag")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return start_update_stream(counts, output, checkpoint, trigger, partitions)


def read_tag_minute_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["minute", "tag"], ["lines"])
