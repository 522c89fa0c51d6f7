"""Readers for the stored Parquet tables.

Each reader binds its table to the fixed schema by column name, so a column
added upstream is ignored and a renamed one shows up as null rather than
shifting positions. Reads are lazy: Catalyst prunes columns (nested fields
included) and pushes filters into the Parquet scan of whatever a plan uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_repo_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested activity-event table (``repo_events``)."""
    return spark.read.schema(schemas.EVENT).parquet(table_path(tables_dir, "repo_events"))


def read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON event lines with their file and line number."""
    return spark.read.schema(schemas.EVENT_LINES).parquet(table_path(tables_dir, "event_lines"))


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines with their file, arrival time and line number."""
    return spark.read.schema(schemas.LOG_LINES).parquet(table_path(tables_dir, "log_lines"))


def read_catalog_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of ``authors``, ``publishers``, ``books``, ``films`` with its fixed
    schema."""
    return spark.read.schema(schemas.CATALOG[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stored table as a stream: the files it has now, in one batch, and
    later those added to it. Spark lists and reads the files where they are."""
    path = table_path(tables_dir, name)
    # a pattern is also taken where the table is a single file
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
