"""Exact byte-pair encoding and decoding of whole texts.

Byte-pair encoding has a useful property: the last token of every prefix of a
word is unique. It is the one vocabulary entry ending there that the last
token of the remaining shorter prefix can stand next to. So one pass over a
word, with an automaton reporting the entries that end at each character,
fills a table of last tokens; following it backwards gives the exact ids.
Whether two tokens can be neighbours is found by undoing their merges along
the common border and is remembered per pair.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from eventlens.llm.words import Words, fold_for_word_vocabulary, text_slices

END = "</w>"
# The last character of a word is a symbol of its own; it is shifted by this.
FINAL = 0x400
ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
CACHED_WORDS = 100_000

RESULT = "doc_id bigint, ids binary, n_tokens bigint, decoded string"


class WordBpe:
    """A word-level byte-pair vocabulary in the tokenizers library's JSON
    format: lower-casing, white space dropped, ``</w>`` on the last token of
    each word. The library's own normaliser and splitter are used for words
    outside printable ASCII; the merging is done here."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        library = Tokenizer.from_str(definition)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self.specials = {x["content"]: x["id"] for x in parsed["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        vocab = parsed["model"]["vocab"]
        self.tokens = {i: t for t, i in (vocab | self.specials).items()}
        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}  # token: (rank of its merge, left part, right part)
        for rank, (left, right) in enumerate(parsed["model"]["merges"]):
            pair = (vocab[left], vocab[right])
            self._rank[pair] = rank
        merged = {vocab[a + b] for a, b in parsed["model"]["merges"]}
        known = {i for i in vocab.values() if i not in merged}
        for (a, b), rank in self._rank.items():
            token = vocab[self.tokens[a] + self.tokens[b]]
            if token not in known and a in known and b in known and self._apart(a, b, rank):
                self._made[token] = (rank, a, b)
                known.add(token)
        self._automaton = ahocorasick.Automaton()
        for text, i in vocab.items():
            if i in known:
                symbols = _final(text[: -len(END)]) if text.endswith(END) and text != END else text
                self._automaton.add_word(symbols, (i, len(symbols)))
        self._automaton.make_automaton()
        self._fits: dict[int, bool] = {}
        self._words: dict[str, list[int]] = {}
        self._chunks: dict[str, tuple[bytes, str]] = {}

    def _apart(self, a: int, b: int, until: float) -> bool:
        """Whether neighbours a and b stay two tokens up to merge ``until``:
        walk back through the merges that built them and look for an earlier
        merge across the border. Equal merges go from left to right."""
        rank, made = self._rank, self._made
        a_ends = b_ends = until
        while True:
            across = rank.get((a, b))
            if across is not None and across < a_ends and across <= b_ends:
                return False
            a_made, b_made = made.get(a), made.get(b)
            if a_made and (not b_made or a_made[0] > b_made[0]):
                a_ends, a = a_made[0], a_made[2]
            elif b_made:
                b_ends, b = b_made[0], b_made[1]
            else:
                return True

    def word(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's byte characters."""
        ids = self._words.get(word)
        if ids is not None:
            return ids
        fits, last = self._fits, [None] * len(word)
        for end, (token, size) in self._automaton.iter(_final(word)):
            if last[end] is not None:
                continue
            before = end - size
            if before >= 0:
                if last[before] is None:
                    continue
                pair = last[before][0] << 32 | token
                ok = fits.get(pair)
                if ok is None:
                    if len(fits) > 4 * CACHED_WORDS:
                        fits.clear()
                    ok = fits[pair] = self._apart(last[before][0], token, float("inf"))
                if not ok:
                    continue
            last[end] = (token, size)
        ids, at = [], len(word) - 1
        while at >= 0:
            token, size = last[at]
            ids.append(token)
            at -= size
        ids.reverse()
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        self._words[word] = ids
        return ids

    def forget(self) -> None:
        """Drop what was remembered of earlier texts."""
        for remembered in (self._fits, self._words, self._chunks):
            remembered.clear()

    def chunk(self, text: str) -> list[int]:
        """Ids of a text without ASCII white space."""
        if text.isascii() and text.isprintable() and "<|" not in text:
            return [i for w in ASCII_PIECES.findall(text.lower()) for i in self.word(w)]
        ids = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.specials:
                ids.append(self.specials[part])
            elif part:
                ids += [i for w, _ in self._split(self._normalize(part)) for i in self.word(w)]
        return ids

    def chunk_result(self, text: str) -> tuple[bytes, str]:
        """Packed ids and decoded text of a text without ASCII white space."""
        found = self._chunks.get(text)
        if found is None:
            ids = self.chunk(text)
            if len(self._chunks) > 2 * CACHED_WORDS:
                self._chunks.clear()
            found = self._chunks[text] = (struct.pack(f"<{len(ids)}I", *ids), self.decode(ids))
        return found

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; none for null."""
        return [i for part in re.split(r"[ \t-\r]+", text or "") if part for i in self.chunk(part)]

    def decode(self, ids) -> str:
        """The vocabulary has no decoder of its own: the tokens' texts, joined
        by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _final(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + FINAL)


@lru_cache(maxsize=2)
def _model(digest: str, definition: str) -> WordBpe:
    return WordBpe(definition)


def read_definition(path: str) -> str:
    """A tokenizer file, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and decode the ids.

    Returns doc_id, ids (little-endian unsigned 32-bit integers), n_tokens and
    decoded. A null, empty or blank text has no ids and decodes to an empty
    text. Rows are independent: repeated rows give repeated results, other
    columns are ignored, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    digest = hashlib.sha256(definition.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(digest, shared.value)
        for batch in batches:
            for part in text_slices(batch):
                yield _encoded(part, model)
        # the process may serve other work next
        model.forget()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(run, RESULT)


def _encoded(part: pa.RecordBatch, model: WordBpe) -> pa.RecordBatch:
    """Each distinct word of the slice is encoded and decoded once."""
    words = Words(fold_for_word_vocabulary(part.column("text")))
    known = [model.chunk_result(word) for word in words.vocabulary.to_pylist()]
    ids, texts = [x[0] for x in known], [x[1] for x in known]
    codes, bounds = words.codes.tolist(), words.bounds.tolist()
    rows = [codes[a:b] for a, b in zip(bounds, bounds[1:])]
    encoded = [b"".join(map(ids.__getitem__, row)) for row in rows]
    # only an odd word (say, a lone no-break space) has no tokens
    decoded = [" ".join(map(texts.__getitem__, row)) for row in rows] if all(ids) else [
        " ".join([texts[c] for c in row if ids[c]]) for row in rows
    ]
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id"),
            pa.array(encoded, pa.binary()),
            pa.array([len(x) // 4 for x in encoded], pa.int64()),
            pa.array(decoded, pa.string()),
        ],
        ["doc_id", "ids", "n_tokens", "decoded"],
    )
