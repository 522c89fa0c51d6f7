"""Generic, skew-aware aggregation building blocks.

Most activity analyses are one choice of *keys x measure x shape*: the
measure is events, commit entries or active actors; the shape is one row per
group, the group's figure attached to every row, or the extremes over all
groups. These helpers build each shape once.

Scale notes
-----------
* ``groupBy(...).agg(...)`` is planned by Spark as a partial (map-side)
  aggregate, a shuffle of one row per key per task, and a final aggregate.
  A hot key (a bot making a tenth of all events) therefore costs one row per
  map task in the shuffle, not a tenth of the data.
* Per-row group figures are computed as *aggregate, then join back* rather
  than ``count().over(Window.partitionBy(keys))``. A window must move every
  row of a group into one task and sort it there; the join lets adaptive
  execution split a hot partition of the large side (skew join) or broadcast
  the aggregated side when its measured size is small.
* Distinct counts per group run as two aggregation levels (keys plus value,
  then keys), both with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "events") -> DataFrame:
    """One row per distinct key combination found, null keys forming groups,
    with the number of rows in the group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], measure: Column, name: str) -> DataFrame:
    """One row per key combination with the sum of a non-null measure."""
    return df.groupBy(*keys).agg(F.sum(measure).cast("long").alias(name))


def distinct_count_by(
    df: DataFrame, keys: Sequence[str], value: str | Column, name: str
) -> DataFrame:
    """One row per key combination with the number of distinct non-null
    values. A struct value counts unless the struct itself is null, so a
    record with some null fields still counts."""
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(name))


def extremes(groups: DataFrame, value: str, label: str) -> DataFrame:
    """One row: the largest and smallest ``value`` over the given groups,
    named ``max_<label>`` and ``min_<label>``. Only groups that occur take
    part; no groups give one row of nulls."""
    return groups.agg(
        F.max(value).cast("long").alias(f"max_{label}"),
        F.min(value).cast("long").alias(f"min_{label}"),
    )


def tag_with_group_measure(
    df: DataFrame, keys: Sequence[str], measure: Column, name: str
) -> DataFrame:
    """Attach to every row of ``df`` the ``measure`` of its key group.

    Null keys form groups of their own, so the join back is null-safe. The
    output keeps every input row, duplicates included, in no fixed order.
    """
    groups = df.groupBy(*keys).agg(measure.alias(name))
    left = df.alias("_row")
    right = groups.alias("_grp")
    cond = [F.col(f"_row.{k}").eqNullSafe(F.col(f"_grp.{k}")) for k in keys]
    return left.join(right, cond, "inner").select("_row.*", F.col(f"_grp.{name}"))


def top_with_ties(df: DataFrame, by: str, k: int) -> DataFrame:
    """Rows whose ``by`` is at least the k-th largest value (the smallest
    value when there are fewer than k rows); ties at the boundary are all
    kept.

    The threshold is a scalar subquery over a distributed top-k
    (``TakeOrderedAndProject``), so no task sees more than k rows per
    partition, and the aggregation feeding both sides is computed once and
    reused.
    """
    threshold = df.orderBy(F.col(by).desc()).limit(k).select(F.min(by)).scalar()
    return df.filter(F.col(by) >= threshold)


def approx_distinct(value: Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-null values of a string column.

    Uses a HyperLogLog sketch whose small-cardinality (coupon list) mode is
    exact in practice, and whose relative standard error at ``lg_k=14`` is
    under 1%. Sketches merge across tasks, so the estimate is one pass with
    partial aggregation.
    """
    # sketches skip empty text, so every value gets a first character
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("."), value), lg_k)).cast("long")


def record_key(record: str | Column) -> Column:
    """An exact text encoding of a struct: equal text for equal records,
    null for a null record. Used to feed string-only sketches."""
    c = F.col(record) if isinstance(record, str) else record
    return F.to_json(c)
