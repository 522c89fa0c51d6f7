"""Analyses of raw ``timestamp,message,tag`` log lines.

Input rows are ``file, arrived_at, line_no, line`` (``schemas.LOG_LINES``):
one row per line of a delivered file, each file being one batch. Parsing
rules are in ``eventlens.functions.logs``.

The batch forms here give the same final results as the streaming jobs in
``eventlens.streaming.logs`` and serve for backfills and checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import log_fields, minute_of


def with_log_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``time``, ``message``, ``tag`` and ``good`` parsed from ``line``."""
    fields = log_fields(line)
    return lines.withColumns(fields)


def parse_log_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """One row per good line, repeated lines included: file, line number,
    time (UTC), message exactly as written, and integer tag.

    ``on_error="drop"`` leaves bad lines out (``log_bad_lines`` lists them);
    ``on_error="fail"`` makes the job fail on the first bad line, naming its
    file and line number.
    """
    parsed = with_log_fields(lines)
    if on_error == "fail":
        parsed = parsed.withColumn(
            "good",
            F.when(
                F.col("good"),
                F.lit(True),
            ).otherwise(
                F.raise_error(F.format_string("bad log line %s:%s", "file", "line_no")).cast("boolean")
            ),
        )
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.filter("good").select("file", "line_no", "time", "message", "tag")


def log_bad_lines(lines: DataFrame) -> DataFrame:
    """One row per line that does not parse, copied unchanged with its file
    and line number."""
    return with_log_fields(lines).filter(~F.col("good")).select("file", "line_no", "line")


def batch_tag_counts(lines: DataFrame) -> DataFrame:
    """Per file and tag present among its good lines, the number of good
    lines."""
    return (
        parse_log_lines(lines)
        .groupBy("file", "tag")
        .agg(F.count(F.lit(1)).alias("batch_count"))
    )


def running_tag_counts(lines: DataFrame) -> DataFrame:
    """Per tag seen in any good line, its number of good lines."""
    return parse_log_lines(lines).groupBy("tag").agg(F.count(F.lit(1)).alias("total_count"))


def tag_counts_per_minute(lines: DataFrame) -> DataFrame:
    """Good lines per tag and minute of the time written in the line; late
    lines count in their own minute."""
    return (
        parse_log_lines(lines)
        .groupBy(minute_of("time").alias("minute"), "tag")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def tag_counts_with_totals(lines: DataFrame) -> DataFrame:
    """Per file and tag present in it: the file's count next to the tag's
    running total over this and all earlier files, files ordered by arrival
    time, then name.

    Lines are first reduced to one row per (file, tag) with partial
    aggregation, so the running-sum window sorts one row per file for each
    tag, never the lines of a hot tag.
    """
    per_file = (
        with_log_fields(lines)
        .filter("good")
        .groupBy("file", "tag")
        .agg(
            F.count(F.lit(1)).alias("batch_count"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )
    arrival = (
        Window.partitionBy("tag")
        .orderBy("arrived_at", "file")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_file.select(
        "file",
        "tag",
        "batch_count",
        F.sum("batch_count").over(arrival).cast("long").alias("total_count"),
    )
