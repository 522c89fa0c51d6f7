"""Entry points for the log-line analyses over the stored ``log_lines``
table. The streaming forms, over folders that receive log files, are in
``eventlens.streaming.logs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import logs
from eventlens.sources.tables import read_log_lines


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_log_lines(read_log_lines(spark, tables_dir))


def log_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_bad_lines(read_log_lines(spark, tables_dir))


def batch_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.batch_tag_counts(read_log_lines(spark, tables_dir))
