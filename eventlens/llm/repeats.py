"""Removal of long word runs that repeat across or within documents.

A run of ``length`` words that starts earlier elsewhere (smaller doc_id, or
same document and earlier start) is a repeat; every word that a repeat covers
goes. Hashing every run of the corpus would shuffle one entry per word, so the
search takes two steps:

1. Anchors. Short runs are hashed only at positions whose remainder modulo
   ``PERIOD`` lies in a difference cover: for any two positions there is a
   common shift below the period that brings both into the cover. Two equal
   long runs therefore always share an equal anchor at the same offset.
2. Extension. Only long runs that hold a repeated anchor are hashed in full
   and compared; all but the first of each are repeats.

Entries travel in packed blocks per hash range. Each task first sets apart
what it can decide alone and sends one entry per distinct run, so a passage
in a third of all documents costs one entry per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventlens.llm.ordering import task_count
from eventlens.llm.words import Words, text_slices

LENGTH = 20
PERIOD = 13
COVER = np.isin(np.arange(PERIOD), (0, 1, 3, 9))

_BLOCK = "bucket int, keys binary, docs binary, places binary, known_docs binary, known_places binary"
_PLACES = "part int, docs binary, places binary"
RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept string"


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut repeated runs of ``length`` words out of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_removed and kept, the remaining words joined by
    single spaces. Words are parted by ASCII white space and compared as they
    are. Null, blank and shorter texts lose nothing. ``doc_id`` identifies a
    document; other columns are ignored. ``length`` is at least ``PERIOD``.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD}")
    anchor = length - PERIOD + 1
    texts = docs.select("doc_id", "text")
    buckets = task_count(docs)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words = Words(part.column("text"))
            starts, hashes = words.windows(anchor)
            places = words.positions()[starts]
            chosen = COVER[places % PERIOD]
            ids = part.column("doc_id").to_numpy()[words.rows()[starts[chosen]]]
            yield from _deal(hashes[chosen], ids, places[chosen], buckets, spare_first=False)

    def long_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batch.filter(pc.is_valid(batch.column("places"))) for batch in batches):
            words = Words(part.column("text"))
            starts, hashes = words.windows(length)
            found = np.zeros(len(words.codes) + 1, np.int32)
            found[_marked(part.column("places"), words.bounds)] = 1
            before = np.cumsum(found) - found
            chosen = before[starts + PERIOD] > before[starts]
            places, starts = words.positions()[starts[chosen]], starts[chosen]
            ids = part.column("doc_id").to_numpy()[words.rows()[starts]]
            yield from _deal(hashes[chosen], ids, places, buckets, spare_first=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield _cut(part, length)

    usable = texts.where("doc_id is not null and text is not null")
    shared = _gathered(usable.mapInArrow(anchors, _BLOCK), buckets, spare_first=False)
    # a left join both times, so that the texts are shuffled once for both
    repeats = _gathered(texts.join(shared, "doc_id", "left").mapInArrow(long_runs, _BLOCK), buckets, spare_first=True)
    return texts.join(repeats, "doc_id", "left").mapInArrow(cut, RESULT)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of limited text size, each in doc_id order."""
    for batch in batches:
        for part in text_slices(batch):
            yield part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))


def _deal(hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, buckets: int, spare_first: bool) -> Iterator[pa.RecordBatch]:
    """Packed blocks by hash range of the entries, which are in (document,
    place) order: one entry per distinct hash, and apart from them those that
    this task already knows to be repeated (all of a hash seen twice, or all
    but its first)."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids, places = hashes[order], ids[order].astype("<i8"), places[order].astype("<i4")
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    known = ~first
    if not spare_first:
        known[:-1] |= ~first[1:]
    # in order of documents, so that each block has few of them
    known = np.flatnonzero(known)
    known = known[np.argsort(ids[known], kind="stable")]
    hashes, sent_ids, sent_places = hashes[first], ids[first], places[first]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    rows = []
    for b, apart in enumerate(np.array_split(known, buckets)):
        some = slice(edges[b], edges[b + 1])
        if edges[b] < edges[b + 1] or len(apart):
            keys = hashes[some] if spare_first else hashes[some].astype("<u4")
            rows.append((b, *(x.tobytes() for x in (keys, sent_ids[some], sent_places[some], ids[apart], places[apart]))))
    if rows:
        kinds = [pa.int32(), *[pa.binary()] * 5]
        names = ["bucket", "keys", "docs", "places", "known_docs", "known_places"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _gathered(blocks: DataFrame, parts: int, spare_first: bool) -> DataFrame:
    """Per document, the packed list of the places whose entry is repeated.
    Blocks by hash range become blocks by document, then documents."""
    found = blocks.groupBy("bucket").applyInArrow(_repeated(parts, spare_first), _PLACES)
    return found.groupBy("part").applyInArrow(_by_document, "doc_id bigint, places binary")


def _read(block: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(block.column(name).to_pylist()), kind)


def _cut_by(values: np.ndarray) -> np.ndarray:
    """Edges of the runs of equal values."""
    return np.flatnonzero(np.diff(values, prepend=values[:1] - 1, append=values[-1:] + 1))


def _by_document(block: pa.Table) -> pa.Table:
    ids, places = _read(block, "docs", "<i8"), _read(block, "places", "<i4")
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order]
    edges = _cut_by(ids)
    lists = [places[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    return pa.table({"doc_id": pa.array(ids[edges[:-1]], pa.int64()), "places": pa.array(lists, pa.binary())})


def _repeated(parts: int, spare_first: bool) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        # the shorter keys of anchors may match by chance, which only costs a comparison later
        keys = _read(block, "keys", "<u8" if spare_first else "<u4")
        ids, places = _read(block, "docs", "<i8"), _read(block, "places", "<i4")
        order = np.lexsort((places, ids, keys)) if spare_first else np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)
        same = keys[order][1:] == keys[order][:-1]
        again[1:] = same
        if not spare_first:
            again[:-1] |= same
        found = order[again]
        ids = np.concatenate([ids[found], _read(block, "known_docs", "<i8")])
        places = np.concatenate([places[found], _read(block, "known_places", "<i4")])
        part = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
        order = np.lexsort((ids, part))
        part, ids, places = part[order], ids[order], places[order]
        edges = _cut_by(part)
        pieces = [(ids[a:b].tobytes(), places[a:b].tobytes()) for a, b in zip(edges, edges[1:])]
        docs, lists = zip(*pieces) if pieces else ((), ())
        return pa.table({"part": pa.array(part[edges[:-1]], pa.int32()), "docs": pa.array(docs, pa.binary()), "places": pa.array(lists, pa.binary())})

    return run


def _marked(places: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Word indexes in the slice of the places listed for each row."""
    lists = [np.frombuffer(x or b"", "<i4") for x in places.to_pylist()]
    return np.concatenate([x + at for x, at in zip(lists, bounds)]).astype(np.int64)


def _cut(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    words = Words(part.column("text"))
    edges = np.zeros(len(words.codes) + 1, np.int64)
    starts = _marked(part.column("places"), words.bounds)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + length, len(edges) - 1), -1)
    kept = np.cumsum(edges)[:-1] <= 0
    left = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    text = words.vocabulary.to_pylist()
    codes = words.codes[kept].tolist()
    joined = [" ".join(map(text.__getitem__, codes[a:b])) for a, b in zip(left, left[1:])]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(words.counts), pa.array(words.counts - np.diff(left)), pa.array(joined, pa.string())],
        ["doc_id", "n_words", "n_removed", "kept"],
    )
