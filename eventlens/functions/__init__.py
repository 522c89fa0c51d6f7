"""Column expressions shared by the plans. All are JVM-side built-ins."""

from eventlens.functions.columns import (
    commit_count,
    era_of,
    minute_of,
    second_of_minute,
    year_of,
)

__all__ = [
    "commit_count",
    "era_of",
    "minute_of",
    "second_of_minute",
    "year_of",
]
