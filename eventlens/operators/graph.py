"""Connected components of large link tables, whatever the type of their nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.workspace import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node, component (its
    smallest node).

    Alternates two contractions: every node hands its larger neighbours, then
    its smaller ones, to the smallest node it knows. Each round is a grouped
    minimum and a join; links are cut from their lineage by reliable
    checkpoints, and the rounds end when nothing changes. An empty table has
    no components; self links and repeated links are harmless.
    """
    shared_dir(links.sparkSession)
    current = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = current.union(current.select("v", "u"))
        current = _hand_over(both, larger=True)
        current = _hand_over(current, larger=False).checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _hand_over(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` (u, v). Each u links its larger (or smaller) neighbours to the
    smallest of them and itself."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    joined = links.join(least, "u")
    moved = joined.where("v > u" if larger else "v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    if not larger:
        moved = moved.union(least)
    return moved.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
