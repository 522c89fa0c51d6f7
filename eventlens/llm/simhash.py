"""Near copies by SimHash fingerprints of 64 bits.

Each bit of a text's fingerprint is the majority of that bit over the hashes of
its three-word shingles, so texts with most shingles in common differ in few
bits. Texts whose fingerprints differ in at most two bits are linked.

Links are found by joining the binary trie of all distinct fingerprints with
itself: two nodes are followed down together, the bits in which their paths
differ are added up, and a pair of nodes is given up as soon as they exceed the
budget. The top levels are walked by Spark: a fingerprint is sent to every pair
of nodes that may hold a partner for it, and pairs with too many fingerprints
are followed further before a task walks the rest of the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import text_slices
from eventlens.operators.graph import components
from eventlens.workspace import run_dir

SHINGLE, SEED = 3, 42
BITS, BUDGET = 64, 2
# Levels that Spark walks at first (more for very many fingerprints), and then at a time.
TOP, MORE = 6, 4
NODE_SIZE = 1 << 16
# Fingerprints of a pair of nodes that a task takes on.
PAIR_SIZE = 1 << 19
HASHES_AT_ONCE = 1 << 15
PAIRS_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None) -> int:
    """SimHash of a text in UTF-8: zero without words; of fewer than three
    words, these are the only shingle. Letters A-Z count as a-z."""
    words = (text or b"").lower().split()
    parts = [words[i:] for i in range(SHINGLE)] if len(words) >= SHINGLE else [[b" ".join(words)]] if words else []
    shingles = map(b" ".join, zip(*parts)) if parts else iter(())
    total, votes = 0, np.zeros(BITS, np.int64)
    while True:
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for _, s in zip(range(HASHES_AT_ONCE), shingles)), np.uint64)
        if not len(hashes):
            break
        total += len(hashes)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed number) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [fingerprint(t) for t in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint bigint")


def close_pairs(values: np.ndarray, a: tuple[int, int], b: tuple[int, int], level: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places i and j of all pairs of the sorted distinct fingerprints
    ``values`` within ``budget`` differing bits, i from the trie node that
    holds the range ``a`` and j from that of ``b`` (the same, or both apart) at
    ``level``."""
    spent = int(values[a[0]] ^ values[b[0]]) >> (BITS - level) if level else 0
    todo = [(level, np.array([[*a, *b, budget - spent.bit_count()]], np.int64))]
    found = [np.zeros((2, 0), np.int64)]
    while todo:
        level, pairs = todo.pop()
        alone = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        i, j = pairs[alone, 0], pairs[alone, 2]  # the rest of both paths is a single one
        near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
        found.append(np.stack([i[near], j[near]]))
        a0, a1, b0, b1, left = pairs[~alone].T
        if not len(a0):
            continue
        bit = np.uint64(1 << (BITS - 1 - level))
        halves = lambda start, end: np.clip(np.searchsorted(values, (values[start] | bit) & ~(bit - np.uint64(1))), start, end)
        a_half, b_half = halves(a0, a1), halves(b0, b1)
        same = a0 == b0  # a node with itself: the halves meet once
        below = np.concatenate(
            [
                np.column_stack([a0, a_half, b0, b_half, left]),
                np.column_stack([a_half, a1, b_half, b1, left]),
                np.column_stack([a0, a_half, b_half, b1, left - 1]),
                np.column_stack([a_half, a1, b0, b_half, left - 1])[~same],
            ]
        )
        below = below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] >= 0)]
        todo += [(level + 1, below[at : at + PAIRS_AT_ONCE]) for at in range(0, len(below), PAIRS_AT_ONCE)]
    return tuple(np.concatenate(found, axis=1))


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest place that each one reaches over the links i - j."""
    root = np.arange(size)
    while True:
        low, new = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _join_nodes(level: int, budget: int):
    """Links of one pair of nodes, as few as keep what is linked together."""

    def run(group: pa.Table) -> pa.Table:
        values = np.sort(group.column("fingerprint").to_numpy().view(np.uint64))
        node = values >> np.uint64(BITS - level)
        half = int(np.searchsorted(node, node[0], side="right"))
        if group.column("flips")[0].as_py():
            pair = ((0, half), (half, len(values))) if half < len(values) else None
        else:
            pair = (0, half), (0, half)
        i, j = close_pairs(values, *pair, level, budget) if pair else (np.zeros(0, np.int64),) * 2
        root = _roots(len(values), i, j)
        linked = np.flatnonzero(root != np.arange(len(values)))
        signed = values.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[root[linked]]})

    return run


def _signed(number: int) -> Column:
    return F.lit(number - (1 << BITS) if number >> (BITS - 1) else number).cast("bigint")


def close_links(prints: DataFrame, budget: int = BUDGET, node_size: int = NODE_SIZE, pair_size: int = PAIR_SIZE) -> DataFrame:
    """Links (a, b) that join the distinct fingerprints ``prints``
    (fingerprint) within ``budget`` differing bits to the same groups as all
    such links do.

    ``flips`` are the bits in which two nodes differ: a fingerprint and its
    flips name a pair of nodes. The number of copies of a fingerprint grows
    with the square of the levels, not with the number of fingerprints.
    """
    spark = prints.sparkSession
    folder = run_dir(spark, "simhash")
    level, step = 0, max(TOP, (prints.count() // node_size).bit_length())
    rows, found = prints.select("fingerprint", F.lit(0).cast("bigint").alias("flips")), None
    while True:
        step = min(step, BITS - level)
        ways = [sum(1 << (BITS - 1 - level - k) for k in some) for n in range(budget + 1) for some in combinations(range(step), n)]
        affordable = F.filter(F.array(*map(_signed, ways)), lambda way: F.bit_count(way) + F.bit_count("flips") <= budget)
        level += step
        own = F.col("fingerprint").bitwiseAND(_signed(((1 << level) - 1) << (BITS - level)))
        rows = rows.withColumn("way", F.explode(affordable)).select("fingerprint", F.col("flips").bitwiseOR(F.col("way")).alias("flips"))
        rows = rows.withColumn("node", F.least(own, own.bitwiseXOR(F.col("flips"))))
        rows.groupBy("node", "flips").count().where(F.col("count") > pair_size).drop("count").write.parquet(f"{folder}/large_{level}")
        large = spark.read.parquet(f"{folder}/large_{level}")
        done = level == BITS or large.isEmpty()
        small = rows if done else rows.join(large, ["node", "flips"], "left_anti")
        links = small.groupBy("node", "flips").applyInArrow(_join_nodes(level, budget), "a bigint, b bigint")
        found = links if found is None else found.union(links)
        if done:
            return found
        rows.join(large, ["node", "flips"], "left_semi").select("fingerprint", "flips").write.parquet(f"{folder}/rows_{level}")
        rows, step = spark.read.parquet(f"{folder}/rows_{level}"), MORE


def near_copies(docs: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Fingerprint and group of every document of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that is reached over links of at most ``budget`` differing
    bits. Texts that are null, empty or blank have the fingerprint zero, which
    is linked like any other. Repeated rows stay; a row without a doc_id gets
    the group of its fingerprint. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "fingerprints")
    with_fingerprint(docs).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents")
    documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{path}/distinct")
    prints = spark.read.parquet(f"{path}/distinct")
    linked = components(close_links(prints, budget)).toDF("fingerprint", "component")
    placed = prints.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(least, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return documents.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
