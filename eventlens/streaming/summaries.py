"""A daily summary per repository, kept up to date while event files arrive.

Each batch adds what its new events say of a repository, day and account, one
row for each, to a table that is split by day. Then the summary is worked out
anew for the repositories and days in the batch only, from those rows. Raw
lines are read once, and late events change their own day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.event_json import iso_timestamp
from eventlens.streaming.feed import judged_lines
from eventlens.streaming.logs import latest_per_key, state_partitions

DAY = ["repo", "day"]
FIGURES = ["events", "accounts", "commits"]
# Variants of whole numbers, whatever their size.
WHOLE_NUMBER = r"^(BIGINT|DECIMAL\([0-9]+,0\))$"


def _text(value):
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def account_days(lines: DataFrame) -> DataFrame:
    """Per repository, UTC day and account (null for none), the events and
    commits in ``text``, each a JSON object. The repository is ``repo`` if that
    is text, else the text under its key ``name``. Events without a repository
    or a time are left out."""
    event = F.from_json("text", "repo variant, created_at string, actor struct<id: variant>, payload struct<commits: array<string>>")
    # read as text, an object that repeats a key still shows its last value
    inner = F.from_json(F.from_json("text", "repo string")["repo"], "name variant")["name"]
    read = lines.select(event.alias("e"), inner.alias("name"))
    number = F.schema_of_variant("e.actor.id").rlike(WHOLE_NUMBER)
    rows = read.select(
        F.when(F.schema_of_variant("e.repo") == "STRING", _text(F.col("e.repo"))).otherwise(_text(F.col("name"))).alias("repo"),
        F.date_from_unix_date(F.floor(F.unix_seconds(iso_timestamp(F.col("e.created_at"))) / 86_400).cast("int")).alias("day"),
        F.when(number, F.try_variant_get("e.actor.id", "$", "string")).alias("account"),
        F.coalesce(F.array_size("e.payload.commits"), F.lit(0)).alias("commits"),
    )
    return rows.dropna(subset=DAY).groupBy(*DAY, "account").agg(F.count("*").alias("events"), F.sum("commits").alias("commits"))


def summary_writer(output: str):
    """A ``foreachBatch`` function that adds a batch's judged lines to the
    tables below ``output``. A repeated batch replaces what it wrote."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, known = batch.sparkSession, os.path.join(output, "accounts")
        added = os.path.join(known, f"batch={batch_id}")
        account_days(batch.where("status = 'new'")).write.mode("overwrite").partitionBy("day").parquet(added)
        rows = spark.read.schema("repo STRING, account STRING, events BIGINT, commits BIGINT, batch BIGINT, day DATE").parquet(known)
        changed = rows.where(F.col("batch") == batch_id).select(*DAY).distinct()
        current = rows.where(F.col("batch") <= batch_id).join(changed, DAY, "left_semi").groupBy(*DAY, "account").agg(F.sum("events").alias("events"), F.sum("commits").alias("commits"))
        summary = current.groupBy(*DAY).agg(F.sum("events").alias("events"), F.count("account").alias("accounts"), F.sum("commits").alias("commits"))
        summary.write.mode("overwrite").parquet(os.path.join(output, "summary", f"batch={batch_id}"))

    return write


def start_repo_days(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start summing up streaming event ``lines`` (file, line_no, text), which
    arrive in order of file; an event delivered again doesn't count."""
    writer = (
        judged_lines(lines)
        .writeStream.outputMode("append")
        .foreachBatch(summary_writer(output))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    with state_partitions(spark, partitions):
        return writer.start()


def read_repo_days(spark: SparkSession, output: str) -> DataFrame:
    """The current events, distinct accounts and commits of each repository and
    day."""
    return latest_per_key(spark, os.path.join(output, "summary"), DAY, FIGURES)
