"""Structured Streaming over a folder that receives Parquet files of
activity events (schema ``schemas.EVENT``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens import schemas
from eventlens.streaming.logs import start_update_stream, latest_per_key


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming events from a folder of Parquet files, oldest file first."""
    reader = spark.readStream.schema(schemas.EVENT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_event_type_counts(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = 1,
    partitions: int | None = None,
) -> StreamingQuery:
    """Running count of events per type (null included), kept in
    checkpointed state; each batch writes the types it changed."""
    events = source if isinstance(source, DataFrame) else event_stream(spark, source, files_per_batch)
    counts = (
        events.groupBy("type")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return start_update_stream(counts, output, checkpoint, trigger, partitions)


def read_event_type_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current count of every event type written by the job."""
    return latest_per_key(spark, output, ["type"], ["events"])
