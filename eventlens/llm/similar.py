"""Similarity join of documents on word shingles, with Bayesian pruning.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold (0.8). Candidates share a band of MinHash
values. Their signatures are then compared a stretch at a time: given m equal
values out of n, the similarity has a Beta posterior, and a pair is dropped as
soon as the probability of reaching the threshold falls below a tolerance.
What is left is verified on the full shingle sets.

Large groups of near copies would have a quadratic number of links. The join
therefore returns classes that no link leaves: first each band's members are
compared with one of them only, the one that shares bands with most others
(most likely the text they were copied from), which settles tight groups; then,
in bands whose members still belong to different classes, every pair across
classes is compared, in blocks. Blocks carry the shingle sets, so that
the many pairs just below the threshold in a large group never leave them.
Links are then counted between all texts of a class, also in blocks, which
return one count per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import Words, mix, text_slices
from eventlens.operators.graph import components
from eventlens.workspace import run_dir

SHINGLE = 5
THRESHOLD = 0.8
# 32 bands of 5 values miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
VALUES = BANDS * ROWS
STRETCH = 32
TOLERANCE = 1e-5
# Documents and shingles of a block, so that a pair of blocks fits one task.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 1 << 22
# The same for counting, which holds a number for every pair of a block.
COUNTED_ROWS = 2048
COUNTED_COLUMNS = 2048

_FACTORS = np.random.default_rng(7).integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)


@lru_cache
def needed_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number n of compared values, the fewest equal ones with which
    P(similarity >= threshold), under a uniform prior, is at least
    ``tolerance``."""
    need = {}
    for n in range(STRETCH, VALUES + 1, STRETCH):
        tail = np.cumsum([comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(n + 1)])
        need[n] = int(np.argmax(tail >= tolerance))
    return need


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of every text and each text's bounds
    in them. Case is ignored; a text of fewer words is one shingle."""
    words = Words(pc.utf8_lower(texts))
    starts, hashes = words.windows(SHINGLE)
    counts = np.maximum(words.counts - SHINGLE + 1, 0)
    short = np.flatnonzero((counts == 0) & (words.counts > 0))
    if len(short):
        own = words.hashes()
        whole = np.array([np.bitwise_xor.reduce(mix(own[a:b], np.arange(b - a, dtype=np.uint64))) for a, b in zip(words.bounds[short], words.bounds[short + 1])], np.uint64)
        hashes = np.insert(hashes, np.concatenate([[0], np.cumsum(counts)])[short], whole)
        counts[short] = 1
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def _signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each text: rows of 32-bit values, all ones without
    shingles."""
    out = np.full((len(bounds) - 1, VALUES), 0xFFFFFFFF, np.uint32)
    row, some = 0, 1 << 15
    while row < len(out):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + some, side="right")) - 1)
        filled = row + np.flatnonzero(np.diff(bounds[row : stop + 1]))
        if len(filled):
            block, edges = hashes[bounds[row] : bounds[stop]], bounds[filled] - bounds[row]
            for k, factor in enumerate(_FACTORS):
                out[filled, k] = np.minimum.reduceat((block * factor) >> np.uint64(32), edges)
        row = stop
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            hashes, bounds = shingles(part.column("text"))
            values = _signatures(hashes, bounds)
            lowered = pc.utf8_lower(part.column("text")).to_pylist()
            blank = np.diff(bounds) == 0
            copies = [None if b else xxhash.xxh3_128_digest(t) for b, t in zip(blank, lowered)]
            short = values.astype("<u2")
            bands = []
            for b in range(BANDS):
                key = np.full(len(values), b, np.uint64)
                for r in range(ROWS):
                    key = mix(key, short[:, b * ROWS + r].astype(np.uint64))
                bands.append(key.view(np.int64))
            flat = pa.array(np.column_stack(bands).ravel())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(copies, pa.binary()),
                    pa.array([v.tobytes() for v in short], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * BANDS), flat),
                ],
                ["doc_id", "copy", "signature", "bands"],
            )


def _alive(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of signature rows survive the stretch-wise comparison."""
    left = np.arange(len(a))
    equal = np.zeros(len(a), np.int64)
    for n, need in needed_matches(threshold).items():
        equal = equal + (a[left, n - STRETCH : n] == b[left, n - STRETCH : n]).sum(1)
        keep = equal >= need
        left, equal = left[keep], equal[keep]
    return left


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, VALUES)


def _prune(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left = _alive(_values(batch.column("of_a")), _values(batch.column("of_b")), threshold)
                yield batch.select(["a", "b"]).take(pa.array(left))

    return run


def _close(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs (a, b) of sorted sets, in order of a, reach the threshold.
    A hundredth below it also passes, since the short hashes may collide."""
    keep = np.zeros(len(a), bool)
    edges = np.flatnonzero(np.diff(a, prepend=-1, append=-1))
    for start, stop in zip(edges, edges[1:]):
        own, others = sets[a[start]], [sets[k] for k in b[start:stop]]
        sizes = np.array([len(x) for x in others])
        flat = np.concatenate(others)
        hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
        common = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
        keep[start:stop] = common >= (threshold - 0.01) * (len(own) + sizes - common)
    return keep


def _across(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Close pairs between classes among the rows of one pair of blocks."""

    def run(block: pa.Table) -> pa.Table:
        values = _values(block.column("signature"))
        sets = [np.frombuffer(x.as_buffer(), "<u4") for x in block.column("short")]
        ids, classes = block.column("doc_id").to_numpy(), block.column("class_id").to_numpy()
        _, inverse, sizes = np.unique(classes, return_inverse=True, return_counts=True)
        rest = np.flatnonzero(inverse != np.argmax(sizes))  # one end of each pair is outside the largest class
        number = block.column("number")[0].as_py()
        found = [np.zeros((0, 2), np.int64)]
        first, need = values[:, :STRETCH], needed_matches(threshold)[STRETCH]
        for at in range(0, len(rest), 64):
            some = rest[at : at + 64]
            equal = np.zeros((len(some), len(ids)), np.uint8)
            for k in range(STRETCH):
                equal += first[some, k][:, None] == first[None, :, k]
            # two documents outside the largest class meet once
            once = (inverse[None, :] == np.argmax(sizes)) | (some[:, None] < np.arange(len(ids))[None, :])
            i, j = np.nonzero((equal >= need) & once & (inverse[some][:, None] != inverse[None, :]))
            left = _alive(values[some[i]], values[j], threshold)
            # a pair is judged in the first band that it shares
            shared = (values[some[i[left]]] == values[j[left]]).reshape(-1, BANDS, ROWS).all(2)
            left = left[shared.argmax(1) == number]
            left = left[_close(sets, some[i[left]], j[left], threshold)]
            found.append(np.column_stack([ids[some[i[left]]], ids[j[left]]]))
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _count_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """For each text of one pair of blocks of a class, the documents of the
    other block (or of its own, where both are the same) that are linked to it.
    Common shingles of all pairs are the product of the texts' 0/1 rows."""

    def run(block: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")]
        sizes, documents = np.array([len(x) for x in sets]), block.column("n_copies").to_numpy()
        own, i, j = (block.column(name).to_numpy() for name in ("own", "i", "j"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        flat = np.concatenate(sets)
        order = np.argsort(flat)
        _, counts = np.unique(flat[order], return_counts=True)
        shared = counts > 1  # others add nothing to any pair
        kept = np.repeat(shared, counts)
        column, owner = np.repeat(np.cumsum(shared) - 1, counts)[kept], np.repeat(np.arange(len(sets)), sizes)[order][kept]
        common = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, int(shared.sum()), COUNTED_COLUMNS):
            a, b = np.searchsorted(column, [at, at + COUNTED_COLUMNS])
            held = np.zeros((len(sets), column[b - 1] - at + 1), np.float32)
            held[owner[a:b], column[a:b] - at] = 1
            common += held[left] @ held[right].T
        linked = common >= threshold * (sizes[left][:, None] + sizes[right] - common)
        links = np.zeros(len(sets), np.int64)
        if i[0] == j[0]:
            np.fill_diagonal(linked, False)
        else:
            links[right] = documents[left] @ linked
        links[left] = linked @ documents[right]
        return pa.table({"first": block.column("doc_id"), "links": links})

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted shingle hashes of each text, whole and cut to 32 bits."""
    for batch in batches:
        for part in text_slices(batch):
            hashes, bounds = shingles(part.column("text"))
            sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
            short = [np.unique((x >> np.uint64(32)).astype("<u4")) for x in sets]
            columns = [
                part.column("doc_id"),
                pa.array([x.tobytes() for x in sets], pa.binary()),
                pa.array([x.tobytes() for x in short], pa.binary()),
                pa.array([len(x) for x in short], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles", "short", "n_shingles"])


def _verify(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(x) + len(y)
                common = both - len(np.unique(np.concatenate([x, y])))
                keep.append(common >= threshold * (both - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class and link count of every document of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of its class) and n_links:
    the number of other documents of similarity ``threshold`` or more. Two
    documents of similarity ``threshold`` or more share a class, directly or
    through others. Texts that differ only in case are copies. Null and blank
    texts are alone; texts under five words are one shingle. ``doc_id``
    identifies a document and is not null; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similar")
    texts = docs.select("doc_id", "text").where("doc_id is not null")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(texts.mapInArrow(_sketch, "doc_id bigint, copy binary, signature binary, bands array<bigint>"), "sketches")
    copies = sketches.where("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    firsts = sketches.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    bands = firsts.select("doc_id", F.posexplode("bands").alias("number", "band"))
    sizes = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    bands = stored(bands.join(sizes, "band"), "shared")
    known = bands.groupBy("doc_id").agg(F.sum("members").alias("known"))
    leaders = bands.join(known, "doc_id").groupBy("band").agg(F.max(F.struct("known", -F.col("doc_id"))).alias("most"))
    leaders = leaders.select("band", (-F.col("most")["col2"]).alias("leader"))
    bands = stored(bands.join(leaders, "band").select("band", "number", "doc_id", "leader"), "bands")
    signatures = sketches.select("doc_id", "signature")

    def shingle_sets(ids: DataFrame, name: str) -> DataFrame:
        # the ids grow with the corpus, so they are never broadcast
        some = texts.join(ids.distinct().hint("merge"), "doc_id", "left_semi")
        return stored(some.mapInArrow(_sets, "doc_id bigint, shingles binary, short binary, n_shingles bigint"), name)

    def verified(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
        sets = sets.select("doc_id", "shingles")
        full = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
        return stored(full.mapInArrow(_verify(threshold), "a bigint, b bigint"), name)

    def in_blocks(placed: DataFrame, key: str, sets: DataFrame, most_rows: int) -> DataFrame:
        """Rows of each group dealt to pairs (i, j) of its blocks."""
        blocks = F.ceil(F.greatest(F.count("*") / most_rows, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
        blocks = placed.join(sets.select("doc_id", "n_shingles"), "doc_id").groupBy(key).agg(blocks.alias("blocks"))
        own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
        rows = placed.join(blocks, key).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return rows.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("blocks", "other")

    pairs = bands.where("doc_id <> leader").select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct()
    pairs = pairs.join(signatures.toDF("a", "of_a"), "a").join(signatures.toDF("b", "of_b"), "b")
    pairs = stored(pairs.select("a", "b", "of_a", "of_b").mapInArrow(_prune(threshold), "a bigint, b bigint"), "led_pairs")
    ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    led_sets = shingle_sets(ends, "led_sets")
    links = verified(pairs, led_sets, "led_links")

    classes = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))
    placed = bands.join(classes, "doc_id", "left").select("band", "number", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    mixed = placed.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high").select("band")
    placed = stored(placed.join(mixed, "band"), "mixed_bands")
    sets = shingle_sets(placed.select("doc_id"), "mixed_sets")
    rows = in_blocks(placed, "band", sets, BLOCK_ROWS).drop("own")
    rows = rows.join(signatures, "doc_id").join(sets.select("doc_id", "short"), "doc_id")
    across = stored(rows.groupBy("band", "i", "j").applyInArrow(_across(threshold), "a bigint, b bigint").distinct(), "mixed_pairs")
    links = links.union(verified(across, sets, "mixed_links")).distinct()

    final = components(links).select(F.col("node").alias("first"), F.col("component").alias("class_id"))
    members = copies.join(final, "first").select(F.col("first").alias("doc_id"), "class_id", "n_copies")
    sets = led_sets.union(sets.join(led_sets.select("doc_id"), "doc_id", "left_anti"))
    rows = in_blocks(members, "class_id", sets, COUNTED_ROWS).join(sets.select("doc_id", "shingles"), "doc_id")
    counted = rows.groupBy("class_id", "i", "j").applyInArrow(_count_links(threshold), "first bigint, links bigint")
    degrees = counted.groupBy("first").agg(F.sum("links").alias("degree"))
    found = copies.join(final, "first", "left").join(degrees, "first", "left")
    return sketches.select("doc_id", "copy").join(found, "copy", "left").select(
        "doc_id",
        F.coalesce("class_id", "first", "doc_id").alias("class_id"),
        (F.coalesce("degree", F.lit(0)) + F.coalesce(F.col("n_copies") - 1, F.lit(0))).alias("n_links"),
    )
