"""Scalar column expressions.

Every function returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Era labels of a book by publication year, as the catalog reports them:
# before 1990, after 2000, and 1990 to 2000 inclusive.
ERA_OLD = "Vecchio"
ERA_NEW = "Nuovo"
ERA_RECENT = "Recente"
ERA_OLD_BEFORE = 1990
ERA_NEW_AFTER = 2000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def second_of_minute(ts: str | Column = "created_at") -> Column:
    """Second of the minute (0-59) of a timestamp, in UTC.

    Computed from the epoch so the answer does not depend on the session
    time zone. Different minutes share a second; a null time gives null.
    """
    return F.pmod(F.unix_seconds(_col(ts)), F.lit(60)).cast("int")


def minute_of(ts: str | Column) -> Column:
    """The timestamp truncated to its minute, in UTC, independent of the
    session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(60)))


def commit_count(commits: str | Column = "payload.commits") -> Column:
    """Number of entries in a commit list; null and empty lists give 0.

    Measured on the list of each entry's boolean ``distinct`` field, which
    has the same length as the list. That lets Parquet nested-column pruning
    read one small field instead of whole commit records with their
    messages.
    """
    if isinstance(commits, str):
        narrow = F.col(f"{commits}.distinct")
    else:
        narrow = commits.getField("distinct")
    return F.coalesce(F.array_size(narrow), F.lit(0)).cast("long")


def year_of(text: str | Column) -> Column:
    """The integer a year text denotes, surrounding white space ignored.

    Only an optional sign and digits count; ``1970s``, ``c. 1962``,
    ``1962?``, ``unknown``, ``1962.0`` and null give null.
    """
    t = F.regexp_extract(_col(text), r"^\s*([+-]?[0-9]+)\s*\z", 1)
    return F.when(t != "", t.try_cast("int"))


def era_of(year: str | Column, old: int = ERA_OLD_BEFORE, new: int = ERA_NEW_AFTER) -> Column:
    """Era label of a publication year (an integer column): before ``old``,
    after ``new``, or in between inclusive; null year, null era."""
    y = _col(year)
    return (
        F.when(y < old, F.lit(ERA_OLD))
        .when(y > new, F.lit(ERA_NEW))
        .when(y.isNotNull(), F.lit(ERA_RECENT))
    )
