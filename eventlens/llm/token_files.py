"""Token ids as compact binary blocks.

Ids are packed in blocks by patched frame of reference: the block's minimum
is subtracted, the differences are packed at a width that fits most of them
(a percentile), and the larger ones are stored apart with their positions.
An index of block starts lets a reader unpack any stretch of ids alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.ordering import range_bounds, task_count, with_part
from eventlens.llm.words import Words, fold_for_word_vocabulary, text_slices

BLOCK = 8192
PERCENTILE = 98.0
HEADER = np.dtype([("low", "<u4"), ("count", "<u4"), ("outliers", "<u4"), ("width", "<u4")])
CACHED_WORDS = 600_000

FILE_SCHEMA = "part int, slice int, doc_ids binary, counts binary, blocks binary, block_starts binary"


def pack(ids: np.ndarray, percentile: float = PERCENTILE) -> tuple[bytes, np.ndarray]:
    """Blocks of ``ids`` and the byte at which each starts (and the end)."""
    out, starts, at = [], [0], 0
    for i in range(0, len(ids), BLOCK):
        block = ids[i : i + BLOCK].astype(np.uint32)
        low = block.min()
        above = block - low
        width = int(np.percentile(above, percentile, method="higher")).bit_length()
        over = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.zeros(0, int)
        fitting = above & np.uint32((1 << width) - 1)
        bits = np.unpackbits(fitting.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
        header = np.array([(low, len(block), len(over), width)], HEADER)
        piece = b"".join([header.tobytes(), np.packbits(bits, bitorder="little").tobytes(), over.astype("<u2").tobytes(), above[over].astype("<u4").tobytes()])
        out.append(piece)
        at += len(piece)
        starts.append(at)
    return b"".join(out), np.array(starts, "<u8")


def unpack(blocks: bytes, starts: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive)."""
    out = [np.zeros(0, np.uint32)]
    for at in starts[:-1][first:last].tolist():
        low, count, outliers, width = np.frombuffer(blocks, HEADER, 1, at)[0].tolist()
        at += HEADER.itemsize
        size = -(-count * width // 8)
        bits = np.unpackbits(np.frombuffer(blocks, np.uint8, size, at), count=count * width, bitorder="little")
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :width] = bits.reshape(count, width)
        values = np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()
        at += size
        values[np.frombuffer(blocks, "<u2", outliers, at)] = np.frombuffer(blocks, "<u4", outliers, at + 2 * outliers)
        out.append(values + np.uint32(low))
    return np.concatenate(out)


class _Encoder:
    """The tokenizers library over distinct words: its word vocabularies drop
    white space, so a text's ids are those of its words, one after another."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.between, self.mark = next((i, t.content) for i, t in self.library.get_added_tokens_decoder().items())
        self.known: dict[str, bytes] = {}

    def ids(self, words: list[str], counts: np.ndarray) -> list[bytes]:
        """Packed ids of each word. New words are encoded together, parted by
        a special token; a word that holds special tokens goes alone. Words
        that occur once (``counts``) are not remembered: most never come
        again, and they would fill the memory."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        out = [*map(self.known.get, words)]
        new = [i for i, ids in enumerate(out) if ids is None]
        plain = [i for i in new if "<|" not in words[i]]
        for start in range(0, len(plain), 20_000):
            some = plain[start : start + 20_000]
            text = self.mark.join([words[i] for i in some])
            found = np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            packed, cuts = found.tobytes(), np.flatnonzero(found == self.between).tolist()
            for i, a, b in zip(some, [-1, *cuts], [*cuts, len(found)]):
                out[i] = packed[4 * a + 4 : 4 * b]
        for i in new:
            if "<|" in words[i]:
                out[i] = np.array(self.library.encode(words[i], add_special_tokens=False).ids, "<u4").tobytes()
        often = counts > 1
        self.known.update((words[i], out[i]) for i in new if often[i])
        return out


@lru_cache(maxsize=2)
def _encoder(digest: str, definition: str) -> _Encoder:
    return _Encoder(definition)


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode ``docs`` (doc_id, text), append ``end_id`` to each document and
    write all ids to ``path`` in ascending doc_id order.

    Null and empty texts have the end id alone. Rows without a doc_id have no
    place in the order and are left out. Each stored row is one slice
    of an ordered part: its documents, their id counts, the packed blocks and
    the block starts. An empty table writes no rows.
    """
    parts = task_count(docs)
    narrow = docs.select("doc_id", "text").where("doc_id is not null")
    dealt = with_part(narrow, "doc_id", range_bounds(narrow, "doc_id", parts))
    ordered = dealt.repartition(parts, "part").sortWithinPartitions("part", "doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    digest = hashlib.sha256(definition.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(digest, shared.value), 0
        for batch in batches:
            for some in text_slices(batch):
                numbers = some.column("part").to_numpy()
                edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
                for a, b in zip(edges, edges[1:]):
                    yield _packed_slice(some.slice(a, b - a), encoder, end_id, number)
                    number += 1
        # the process may serve other work next
        pa.default_memory_pool().release_unused()

    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def _packed_slice(some: pa.RecordBatch, encoder: _Encoder, end_id: int, number: int) -> pa.RecordBatch:
    words = Words(fold_for_word_vocabulary(some.column("text")))
    packed = encoder.ids(words.vocabulary.to_pylist(), np.bincount(words.codes, minlength=len(words.vocabulary)))
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    of_word = sizes[words.codes]
    stops = np.concatenate([[0], np.cumsum(of_word)])
    first = (np.cumsum(sizes) - sizes)[words.codes]
    flat = np.frombuffer(b"".join(packed), "<u4")[np.arange(stops[-1]) + np.repeat(first - stops[:-1], of_word)]
    ends = stops[words.bounds]
    ids = np.insert(flat, ends[1:], end_id)
    blocks, starts = pack(ids)
    row = [int(some.column("part")[0].as_py()), number, some.column("doc_id").to_numpy().astype("<i8").tobytes(), (np.diff(ends) + 1).astype("<i8").tobytes(), blocks, starts.tobytes()]
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["part", "slice", "doc_ids", "counts", "blocks", "block_starts"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Unpack the files of :func:`write_token_files`: doc_id, ids (packed as
    little-endian unsigned 32-bit integers), n_tokens, and where the document
    lies: part, slice and the number of the slice's ids before it."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    return files.mapInArrow(_unpacked, "part int, slice int, doc_id bigint, ids binary, n_tokens bigint, within bigint")


def with_starts(tokens: DataFrame, path: str) -> DataFrame:
    """Add start, the number of ids of all documents before each, to rows of
    :func:`read_token_files`. The join moves them, so drop the ids first where
    they are not needed."""
    files = tokens.sparkSession.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.select("part", "slice", "counts").mapInArrow(_slice_sizes, "part int, slice int, size bigint")
    before = Window.orderBy("part", "slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    placed = tokens.join(offsets, ["part", "slice"]).withColumn("start", F.col("offset") + F.col("within"))
    return placed.drop("part", "slice", "offset", "within")


def _slice_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [int(np.frombuffer(x, "<i8").sum()) for x in batch.column("counts").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("slice"), pa.array(sizes, pa.int64())], ["part", "slice", "size"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            counts = np.frombuffer(row["counts"], "<i8")
            ids = unpack(row["blocks"], np.frombuffer(row["block_starts"], "<u8")).astype("<u4").tobytes()
            ends = np.cumsum(counts)
            pieces = [ids[4 * (b - n) : 4 * b] for b, n in zip(ends.tolist(), counts.tolist())]
            same = lambda v: pa.array(np.full(len(counts), v, np.int32))
            yield pa.RecordBatch.from_arrays(
                [same(row["part"]), same(row["slice"]), pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(pieces, pa.binary()), pa.array(counts), pa.array(ends - counts)],
                ["part", "slice", "doc_id", "ids", "n_tokens", "within"],
            )

