"""Dealing rows to tasks in key order without a single-task sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, key: str, parts: int) -> list[int]:
    """Up to ``parts - 1`` ascending values of integer column ``key`` that cut
    the rows into runs of similar size. Reads only that column."""
    if parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    found = df.agg(F.percentile_approx(key, shares, 20 * parts)).first()[0] or []
    return sorted(set(found))


def with_part(df: DataFrame, key: str, bounds: list[int], name: str = "part") -> DataFrame:
    """Add the number of the run that each row falls in: part i holds the keys
    from ``bounds[i - 1]`` up to, not including, ``bounds[i]``. A binary search
    on doubles; keys beyond 2**53 keep their order, give or take a neighbour."""
    if not bounds:
        return df.withColumn(name, F.lit(0))
    edges = [float("-inf"), *map(float, bounds), float("inf")]
    marked = df.withColumn("_key", F.col(key).cast("double"))
    dealt = Bucketizer(splits=edges, inputCol="_key", outputCol="_part").transform(marked)
    return dealt.withColumn(name, F.col("_part").cast("int")).drop("_key", "_part")


def task_count(df: DataFrame) -> int:
    """How many tasks the session deals a shuffle to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
