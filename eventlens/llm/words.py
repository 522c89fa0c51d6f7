"""Words of Arrow text columns as flat numpy arrays, and hashes of word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task works on at a time; it needs some thirty times that.
SLICE_BYTES = 4 << 20

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(31)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text each
    (a longer single text is a run of its own), so that working memory does
    not depend on the batch size."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, base = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start, base = stop, int(ends[stop - 1])


def fold_for_word_vocabulary(texts: pa.Array) -> pa.Array:
    """The same texts with fewer distinct words, for vocabularies that lower
    the case, drop white space and part letters from punctuation: their ids
    stay the same. Texts that may hold special tokens are left alone."""
    special = pc.fill_null(pc.match_substring(texts, "<|"), False)
    folded = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
    return pc.if_else(special, texts, folded)


class Words:
    """The white-space separated words of every text of a column.

    ``codes`` holds one entry per word, in order, pointing into ``vocabulary``
    (the distinct words); ``bounds[i]:bounds[i + 1]`` are the words of row i.
    Null and blank texts have no words. White space is ASCII white space.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        lists = pc.ascii_split_whitespace(trimmed)
        flat = lists.flatten()
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        blank = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
        if blank.any():
            flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
            counts[blank] = 0
        encoded = flat.dictionary_encode()
        self.codes = encoded.indices.to_numpy(zero_copy_only=False)
        self.vocabulary = encoded.dictionary
        self.counts = counts
        self.bounds = np.concatenate([[0], np.cumsum(counts)])

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Each word's 0-based position in its text."""
        return np.arange(len(self.codes)) - np.repeat(self.bounds[:-1], self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False).astype(object)
        if not len(distinct):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(distinct, categorize=False)[self.codes]

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Start indexes and hashes of all runs of ``size`` words that lie in
        one text."""
        runs = run_hashes(self.hashes() if hashes is None else hashes, size)
        starts = np.flatnonzero((np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.codes)))[: len(runs)] >= size)
        return starts, runs[starts]


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two, depending on their order."""
    with np.errstate(over="ignore"):
        x = a * _A + (b ^ (b >> _SHIFT)) * _B
        return x ^ (x >> _SHIFT)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``hashes[i:i + size]`` for every i, in log2(size) passes."""
    n = max(0, len(hashes) - size + 1)
    part, width, out, done = hashes, 1, None, 0
    while True:
        if size & width:
            piece = part[done : done + n]
            out = piece if out is None else mix(out, piece)
            done += width
        if 2 * width > size:
            return out
        part = mix(part[: max(0, len(part) - width)], part[width:])
        width *= 2
