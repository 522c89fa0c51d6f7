"""Benchmark items that leaked into documents, with a budget of word edits.

An item of n words may differ from the document by k edits (a share of n).
Cut into k + 1 pieces, at least one piece must then occur unchanged. A few words
of every piece, those that the fewest other items have, are looked up in all
documents; around each hit, Myers' bit-parallel algorithm finds the smallest
edit distance between the item and any stretch of the document.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import Words, run_hashes, text_slices

EDITS_PER_WORD = 0.15
LOOKUP_WORDS = 5
# Scripts without spaces between words: each character counts as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
# Items held by every task at a time; more are searched in further passes.
ITEMS_PER_PASS = 20_000
RESULT = "doc_id bigint, item_id bigint, edits int, first_word int, last_word int"


def _plain(texts: pa.Array) -> Words:
    """Lower-case words of letters and digits."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+", " ")
    unspaced = pc.match_substring_regex(plain, UNSPACED)
    if pc.any(unspaced).as_py():
        plain = pc.if_else(unspaced, pc.replace_substring_regex(plain, f"({UNSPACED})", r" \1 "), plain)
    return Words(plain)


def edit_distance(item: list[int], text: list[int]) -> tuple[int, int]:
    """The smallest number of edits between ``item`` and a stretch of
    ``text``, and where (exclusive) the first such stretch ends."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        where[word] |= 1 << i
    plus, minus, now = full, 0, size
    best, end = size, 0
    for i, word in enumerate(text, 1):
        same = where.get(word, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        now += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if now < best:
            best, end = now, i
    return best, end


class ItemIndex:
    """A run of words of each piece of the items, by hash."""

    def __init__(self, ids: list[int], texts: list[str | None], edits_per_word: float):
        words = _plain(pa.array(texts, pa.string()))
        hashes = words.hashes()
        runs = {width: run_hashes(hashes, width) for width in range(1, LOOKUP_WORDS + 1)}
        self.items, pieces = [], []
        for item_id, a, b in zip(ids, words.bounds.tolist(), words.bounds[1:].tolist()):
            edits = int((b - a) * edits_per_word)
            cuts = [a + (b - a) * i // (edits + 1) for i in range(edits + 2)]
            if a < b:
                pieces += [(len(self.items), a, start, stop) for start, stop in zip(cuts, cuts[1:])]
                self.items.append((item_id, hashes[a:b].tolist(), edits))
        common = Counter(run for width in runs for run in runs[width].tolist())
        entries = defaultdict(list)
        for item, first, start, stop in pieces:
            width = min(LOOKUP_WORDS, stop - start)
            run, at = min(((int(runs[width][at]), at) for at in range(start, stop - width + 1)), key=lambda x: common[x[0]])
            entries[width].append((run, item, at - first))
        self.starts = {}
        for width, found in entries.items():
            found.sort()
            keys, item, start = (np.array(x, t) for x, t in zip(zip(*found), (np.uint64, np.int64, np.int64)))
            maybe = np.zeros(1 << 20, bool)
            maybe[keys >> np.uint64(44)] = True
            self.starts[width] = keys, item, start, maybe

    def search(self, part: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        """The best match of each item in each document that holds it: the
        document's row, the item's id, edits, first and last word."""
        words = _plain(part.column("text"))
        hashes, rows = words.hashes(), words.rows()
        hits = defaultdict(set)
        for width, (keys, item, start, maybe) in self.starts.items():
            at, runs = words.windows(width, hashes)
            some = np.flatnonzero(maybe[runs >> np.uint64(44)])
            low, high = np.searchsorted(keys, runs[some]), np.searchsorted(keys, runs[some], side="right")
            for i in np.flatnonzero(high > low):
                for j in range(low[i], high[i]):
                    place = int(at[some[i]])
                    hits[int(rows[place]), int(item[j])].add(place - int(start[j]))
        for (row, number), places in hits.items():
            item_id, item, edits = self.items[number]
            first, last = int(words.bounds[row]), int(words.bounds[row + 1])
            best = None
            for place in sorted(places):
                begin = max(first, place - edits)
                distance, end = edit_distance(item, hashes[begin : min(last, place + len(item) + 2 * edits)].tolist())
                if distance <= edits and (best is None or distance < best[0]):
                    stop = begin + end - first
                    best = distance, max(0, stop - len(item)), stop - 1
            if best:
                yield row, item_id, *best


def _passes(items: DataFrame, edits_per_word: float) -> Iterator[Broadcast]:
    """Indexes of all items, each of a bounded number."""
    usable = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null")
    passes = max(1, -(-usable.count() // ITEMS_PER_PASS))
    for number in range(passes):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows], edits_per_word)
        yield items.sparkSession.sparkContext.broadcast(index)


def find_leaks(docs: DataFrame, items: DataFrame, edits_per_word: float = EDITS_PER_WORD) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id, edits
    (in words), first_word and last_word (about where, counting the document's
    words of letters and digits).

    ``docs`` has doc_id and text, ``items`` item_id and text. Case and
    punctuation are ignored. Null and blank texts match nothing. Items too
    short for an edit must occur unchanged; items of one or two words occur by
    chance and are best left out of ``items``. Repeated items and documents
    give repeated rows. The items are searched in passes of bounded size.
    """
    texts = docs.select("doc_id", "text").where("text is not null")
    return reduce(DataFrame.union, (texts.mapInArrow(_search(index), RESULT) for index in _passes(items, edits_per_word)))


def without_leaks(docs: DataFrame, items: DataFrame, edits_per_word: float = EDITS_PER_WORD) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds none of ``items``, as
    :func:`find_leaks` finds them, whatever their other columns."""
    for index in _passes(items, edits_per_word):
        docs = docs.mapInArrow(_clean(index), docs.schema)
    return docs


def _search(index: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = list(index.value.search(part))
                if rows:
                    row, *found = zip(*rows)
                    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()]
                    columns = [part.column("doc_id").take(pa.array(row)), *map(pa.array, found, kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "first_word", "last_word"])

    return run


def _clean(index: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                keep = np.ones(part.num_rows, bool)
                keep[[found[0] for found in index.value.search(part)]] = False
                yield part.filter(pa.array(keep))

    return run
