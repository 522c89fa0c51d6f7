"""Compact codes of vectors: four bytes instead of all components.

Vectors are cut into equal consecutive parts. Every part position has a
codebook of 256 entries, learned in a few rounds of assigning parts to their
nearest entry and moving entries to the mean of their parts. A vector's code is
the number of the nearest entry of each part.

The nearest entry is found by Orchard's search: every entry has a list of all
others, sorted by distance. The list of the best entry so far is read from the
front; a better entry found in it is jumped to, and its list is read from the
front in turn. Entries already compared are marked and not compared again. An
entry more than twice as far from the best one as the part is cannot be nearer
to the part, which ends the search. Components are whole numbers, so all
distances are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vectors import matrix, whole_vectors
from eventlens.operators.aggregates import tag_with_group_measure
from eventlens.workspace import run_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Neighbours taken from a list at a time.
STRIDE = 24
ROWS_AT_ONCE = 1 << 13


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to that of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Codebook:
    """The entries of one part position with their neighbour lists."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        apart = np.array([_distances(self.entries, entry[None]) for entry in self.entries]).reshape(len(entries), len(entries))
        self.neighbours = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.neighbours, 1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of every part, the lower of equally
        near ones, and the squared distance."""
        size = len(self.entries)
        best = np.zeros(len(parts), np.int64)
        least = _distances(parts, self.entries[:1])
        marked = np.zeros((len(parts), size), bool)
        marked[:, 0] = True
        searching, place = np.arange(len(parts)), np.zeros(len(parts), np.int64)
        while len(searching):
            places = place[searching, None] + np.arange(STRIDE)
            listed = best[searching, None], np.minimum(places, size - 1)
            within = (places < size) & (self.apart[listed] <= 4 * least[searching, None])
            entry = self.neighbours[listed]
            row, column = np.nonzero(within & ~marked[searching[:, None], entry])
            compared, against = searching[row], entry[row, column]
            marked[compared, against] = True
            distance = np.full(entry.shape, np.inf)
            distance[row, column] = _distances(parts[compared], self.entries[against])
            low = distance.min(1)
            found = np.where(distance == low[:, None], entry, size).min(1)
            better = (low < least[searching]) | ((low == least[searching]) & (found < best[searching]))
            jumping = searching[better]
            best[jumping], least[jumping], place[jumping] = found[better], low[better], 0
            place[searching[~better]] += STRIDE
            searching = searching[better | within[:, -1]]
        return best, least


def _coded(x: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers (a column per part) and squared distances of vectors."""
    width = x.shape[1] // len(books)
    found = [book.nearest(x[:, p * width : (p + 1) * width].astype(np.float64)) for p, book in enumerate(books)]
    return np.column_stack([f[0] for f in found]), sum(f[1] for f in found)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _part_sums(entries: np.ndarray):
    """For each task, the number and the sum of the parts that each entry is
    nearest to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(entries.shape[:2], np.int64)
        for batch in _slices(batches):
            x = matrix(batch.column("x"))
            codes, _ = _coded(x, books)
            for p in range(len(books)):
                np.add.at(sums[p], codes[:, p], x[:, p * sums.shape[2] : (p + 1) * sums.shape[2]])
                counts[p] += np.bincount(codes[:, p], minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    return run


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` (vec_id and ``x``,
    see :func:`whole_vectors`).

    The entries start as the parts of the vectors of smallest vec_id, so there
    are fewer than ``entries`` of a smaller table. Every round reads all
    vectors; what reaches the driver is one sum per entry.
    """
    first = np.array([r.x for r in vectors.orderBy("vec_id", "x").limit(entries).select("x").collect()], np.int64)
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(first, parts, axis=1))
    for _ in range(rounds):
        sums = vectors.select("x").mapInArrow(_part_sums(books), "part int, entry int, n bigint, sums array<bigint>")
        total = F.array(*(F.sum(F.col("sums")[i]) for i in range(books.shape[2])))
        moved = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("sums")).collect()
        for row in moved:
            books[row.part, row.entry] = np.array(row.sums, np.int64) // row.n
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits a part) and error (squared
    distance to what the code stands for) of ``vectors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = [Codebook(e) for e in books]
        for batch in _slices(batches):
            codes, error = _coded(matrix(batch.column("x")), shared)
            text = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(text, pa.string()), pa.array(error.astype(np.int64))], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.select("vec_id", "label", "x").mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint")


def decode(code: str, books: np.ndarray) -> list[int]:
    """The components that a code stands for."""
    return [int(c) for part, entry in enumerate(bytes.fromhex(code)) for c in books[part, entry]]


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, in decimal digits with commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Codes of ``rows`` (vec_id, label and ``vector``) from codebooks learned
    of them.

    Returns vec_id, code, error, label_error (the error of all vectors of the
    same label, null being one) and codebooks_sha256. Vectors that are null or
    not finite throughout have no code and no row; repeated rows are coded
    each; an empty table gives an empty result. Other columns are ignored.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "vector_codes")
    whole_vectors(rows.select("vec_id", "label", vector), vector, SCALE, PARTS).select("vec_id", "label", "x").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    books = learn_codebooks(vectors)
    encode(vectors, books).write.parquet(f"{folder}/codes")
    coded = tag_with_group_measure(spark.read.parquet(f"{folder}/codes"), ["label"], F.sum("error"), "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
