"""Merkle trees of documents and fixed-size fingerprints taken from them.

A text is cut into pieces of a few words, pieces make paragraphs (up to a line
break), paragraphs make sections, and sections the root. Where a piece or a
section ends depends on its content alone, so an edit changes the hashes on
its own branch only. Equal roots mean equal texts; descending into branches
whose hashes differ leads to the edits.

A fingerprint holds the root and the smallest hashes of its pieces;
two fingerprints estimate how much two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.ordering import range_bounds, task_count, with_part
from eventlens.llm.words import mix, text_slices

# A word ends a piece, and a paragraph ends a section, in one case of so many.
PIECE, SECTION = 2, 4
SKETCH = 128
SUCCESSOR_RESULT = "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, edits array<array<int>>"


class Trees:
    """The trees of a column of texts, level by level. ``levels`` holds, from
    pieces to roots, the hashes of all nodes and the index of the first child
    of each (for pieces: of the first word, words being parted by single
    spaces)."""

    def __init__(self, texts: pa.Array):
        lists = pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " ")
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        words = encoded.dictionary
        own = pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False) if len(words) else np.zeros(0, np.uint64)
        breaks = pc.match_substring(words, "\n").to_numpy(zero_copy_only=False)
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)[codes] + 1
        docs = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
        hashes, line_ends = own[codes], np.flatnonzero(breaks[codes]) + 1
        self.levels = []
        ends = np.union1d(np.union1d(np.flatnonzero(own[codes] % PIECE == 0) + 1, line_ends), docs)
        for level in range(4):
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            place = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.concatenate([[0], ends])))
            hashes = np.add.reduceat(mix(hashes, place.astype(np.uint64)), starts) if len(starts) else hashes[:0]
            self.levels.append((hashes, starts))
            # the next level's ends, counted in nodes of this one
            docs, line_ends = np.searchsorted(ends, docs) + 1, np.searchsorted(ends, line_ends) + 1
            if level == 0:
                ends = np.union1d(line_ends, docs)
            elif level == 1:
                ends = np.union1d(np.flatnonzero(hashes % SECTION == 0) + 1, docs)
            else:
                ends = docs
            if level == 0:
                self.pieces_end = docs

        self.places = np.concatenate([[0], np.cumsum(self.sizes)])  # of words, all texts in a row
        self.lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)

    def first_below(self, level: int, nodes):
        """The first child of each of ``nodes`` of a level; for the number after
        the last node, that after the last child."""
        starts = self.levels[level][1]
        below = len(self.levels[level - 1][0]) if level else len(self.sizes)
        return np.where(nodes < len(starts), starts[np.minimum(nodes, len(starts) - 1)], below)

    def fingerprints(self) -> list[str]:
        """Root and sketch of every text, in hexadecimal digits."""
        pieces = (self.levels[0][0] >> np.uint64(32)).astype(np.uint32)
        counts = np.diff(np.concatenate([[0], self.pieces_end]))
        packed = np.sort(np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << np.uint64(32) | pieces)
        # the second and later times a piece occurs, it counts as another one
        first = np.flatnonzero(np.diff(packed, prepend=~packed[:1]))
        again = np.arange(len(packed)) - np.repeat(first, np.diff(np.append(first, len(packed))))
        packed = np.sort(packed ^ (again.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)))
        edges = np.searchsorted(packed, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(32))
        low = (packed & np.uint64(0xFFFFFFFF)).astype(">u4")
        roots = self.levels[3][0].astype(">u8")
        return [f"{roots[i : i + 1].tobytes().hex()}:{low[a : min(b, a + SKETCH)].tobytes().hex()}" for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def likeness(a: str, b: str) -> float:
    """Estimated share of pieces that two texts have in common, as
    twice the common ones over the sum of both; 1 for equal texts."""
    if a == b:
        return 1.0
    x, y = ({s[i : i + 8] for i in range(17, len(s), 8)} for s in (a, b))
    union = sorted(x | y)
    if min(len(x), len(y)) >= SKETCH:
        union = union[:SKETCH]
    elif max(len(x), len(y)) >= SKETCH:
        # beyond its largest hash, a full sketch says nothing
        limit = max(x if len(x) >= SKETCH else y)
        union = [h for h in union if h <= limit]
    common = sum(h in x and h in y for h in union)
    return 2 * common / (len(union) + common) if union else 0.0


def edited_spans(before: str, after: str) -> list[tuple[int, int]]:
    """Where ``after`` has pieces that ``before`` lacks: code point spans, end
    exclusive."""
    return differing_spans(Trees(pa.array([before])), 0, Trees(pa.array([after])), 0)


def differing_spans(old: Trees, i: int, new: Trees, j: int) -> list[tuple[int, int]]:
    """Spans of text ``j`` of ``new`` whose pieces text ``i`` of ``old`` lacks,
    found by descending into differing branches only."""
    low, high, differing = i, i + 1, np.array([j])
    for level in (3, 2, 1, 0):
        differing = differing[~np.isin(new.levels[level][0][differing], old.levels[level][0][low:high])]
        if not len(differing):
            return []
        if level:
            low, high = old.first_below(level, np.array([low, high]))
            differing = np.concatenate([np.arange(*new.first_below(level, np.array([n, n + 1]))) for n in differing])
    begin = j
    for level in (3, 2, 1, 0):
        begin = new.first_below(level, begin)
    starts, ends = (new.places[new.first_below(0, differing + side)] - new.places[begin] for side in (0, 1))
    apart = starts[1:] != ends[:-1]
    length = int(new.lengths[j])
    return [(int(a), min(int(b), length)) for a, b in zip(starts[np.append(True, apart)], ends[np.append(apart, True)]) if a < length]


def fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every whole text; a null text counts as
    empty, equal texts have equal fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = Trees(part.column("text")).fingerprints()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def compare_with_successors(docs: DataFrame) -> DataFrame:
    """A measure of how fingerprints react to edits. The last third of each
    text is replaced by the beginning of the next document's (in descending
    doc_id, the first following the last); returned are the edited text, both
    fingerprints, the likeness of the document's fingerprint to the edited
    text's and to the next document's, and ``edits``: where (start and end) the
    edited text has pieces that the document lacks. Rows without a doc_id have
    no place in the order and are left out.

    Rows are dealt to tasks in ranges of doc_id, and the first row of a range
    is also sent to the range that precedes it in that order.
    """
    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    parts = 2 * task_count(docs)
    dealt = with_part(narrow, "doc_id", range_bounds(narrow, "doc_id", parts))
    largest = [tuple(r) for r in dealt.groupBy("part").agg(F.max("doc_id")).orderBy("part").collect()]
    # one row per range: the range above it, or the lowest for the very first document
    heads = [(head, above) for (_, head), (above, _) in zip(largest, [*largest[1:], *largest[:1]])]
    ahead = docs.sparkSession.createDataFrame(heads, "doc_id bigint, above int")
    places = F.array_compact(F.array(F.struct("part", F.lit(False).alias("ahead")), F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("part"), F.lit(True).alias("ahead")))))
    rows = dealt.join(F.broadcast(ahead), "doc_id", "left").select("doc_id", "text", F.explode(places).alias("at")).select("doc_id", "text", "at.*")
    ordered = rows.repartition(parts, "part").sortWithinPartitions("part", "ahead", F.desc("doc_id"))
    return ordered.mapInArrow(_successors, SUCCESSOR_RESULT)


def _successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        for part in text_slices(batch, limit=8 << 20):
            part = part if last is None else pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
            last = part.slice(part.num_rows - 1)
            texts, ahead = part.column("text").to_pylist(), part.column("ahead").to_pylist()
            here = [i for i in range(part.num_rows - 1) if not ahead[i]]
            if not here:
                continue
            edited = []
            for i in here:
                cut = len(texts[i]) // 3
                edited.append(texts[i][: len(texts[i]) - cut] + texts[i + 1][:cut])
            edited = pa.array(edited, pa.string())
            before, after = Trees(part.column("text")), Trees(edited)
            plain, changed = before.fingerprints(), after.fingerprints()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(here)),
                    pa.array([len(texts[i]) for i in here], pa.int64()),
                    edited,
                    pa.array([plain[i] for i in here]),
                    pa.array(changed),
                    pa.array([likeness(plain[i], c) for i, c in zip(here, changed)]),
                    pa.array([likeness(plain[i], plain[i + 1]) for i in here]),
                    pa.array([differing_spans(before, i, after, j) for j, i in enumerate(here)], pa.list_(pa.list_(pa.int32()))),
                ],
                ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "edits"],
            )
