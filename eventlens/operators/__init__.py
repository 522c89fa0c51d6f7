"""Generic operators over DataFrames."""

from eventlens.operators.aggregates import (
    approx_distinct,
    count_by,
    distinct_count_by,
    extremes,
    record_key,
    sum_by,
    tag_with_group_measure,
    top_with_ties,
)

__all__ = [
    "approx_distinct",
    "count_by",
    "distinct_count_by",
    "extremes",
    "record_key",
    "sum_by",
    "tag_with_group_measure",
    "top_with_ties",
]
