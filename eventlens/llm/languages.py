"""Language identification with character language models.

One interpolated Kneser-Ney model of four-character runs per language is
learned from labelled texts. Only the longest runs are counted over the
corpus: the lower orders of Kneser-Ney count distinct continuations, which
follow from them. All orders are kept in sorted arrays of packed runs, apart
for each language, so that a run costs memory only where it occurs. A text gets the language with the lowest cross-entropy
per character; a text that even this language predicts hardly better than
random letters is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from eventlens.llm.words import Words, text_slices

ORDER = 4
UNKNOWN = "und"
# Characters of evidence behind the reported score.
EVIDENCE = 20
# About how many labelled documents of each language are learned from.
DOCUMENTS_PER_LANGUAGE = 20_000
# Bytes of text that a task works on at a time.
SLICE_BYTES = 4 << 20
_CHAR = np.uint64(16)


def _letters(texts: pa.Array) -> Words:
    return Words(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " "))


def _runs(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed four-character runs of each distinct word with its borders, the
    word of each run, and the number of runs per word. Characters are kept to
    16 bits."""
    words = vocabulary.to_pylist()
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    chars = np.frombuffer("".join([f"   {w} " for w in words]).encode("utf-32-le"), "<u4").astype(np.uint64) & np.uint64(0xFFFF)
    owner = np.repeat(np.arange(len(words)), sizes)
    starts = np.arange(len(owner)) + owner * (ORDER - 1)
    packed = np.zeros(len(owner), np.uint64)
    for k in range(ORDER):
        packed = packed << _CHAR | chars[starts + k]
    return packed, owner, sizes


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, limit=SLICE_BYTES):
            words = _letters(part.column("text"))
            packed, owner, _ = _runs(words.vocabulary)
            kinds, place = np.unique(packed, return_inverse=True)
            labels = part.column("lang").dictionary_encode()
            of_word = labels.indices.to_numpy(zero_copy_only=False)[words.rows()]
            for i, lang in enumerate(labels.dictionary.to_pylist()):
                weight = np.bincount(words.codes[of_word == i], minlength=len(words.vocabulary))
                counts = np.bincount(place, weights=weight[owner], minlength=len(kinds)).astype(np.int64)
                seen = counts > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * int(seen.sum()), pa.string()), pa.array(kinds[seen].view(np.int64)), pa.array(counts[seen])], ["lang", "run", "n"]
                )


class LanguageModel:
    """Kneser-Ney model of one language."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        order = np.argsort(runs)
        keys, counts = runs[order], counts[order]
        self.orders = []  # from the longest runs down to single characters
        for order in range(ORDER, 0, -1):
            once, twice = int((counts == 1).sum()), int((counts == 2).sum())
            discount = min(max(once / (once + 2 * twice), 0.1), 0.9) if once else 0.5
            contexts, starts, kinds = np.unique(keys >> _CHAR, return_index=True, return_counts=True)
            self.orders.append((keys, counts, discount, contexts, np.add.reduceat(counts, starts), kinds))
            keys, counts = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
        self.limit = self._limit()

    def probabilities(self, runs: np.ndarray, level: int = 0) -> np.ndarray:
        """P(last character | those before) of packed runs."""
        if level == ORDER:
            return np.full(len(runs), 1 / 4096)
        keys, counts, discount, contexts, total, kinds = self.orders[level]
        lower = self.probabilities(runs & np.uint64((1 << 16 * (ORDER - level - 1)) - 1), level + 1)
        count = _looked_up(keys, counts, runs)
        before = runs >> _CHAR
        n, types = _looked_up(contexts, total, before), _looked_up(contexts, kinds, before)
        return np.where(n > 0, (np.maximum(count - discount, 0) + discount * types * lower) / np.maximum(n, 1), lower)

    def _limit(self) -> float:
        """The cross-entropy half way between the learned texts and random
        letters of the language."""
        keys, counts = self.orders[0][:2]
        own = (-np.log2(self.probabilities(keys)) * counts).sum() / counts.sum()
        letters = self.orders[-1][0]
        drawn = letters[np.random.default_rng(5).integers(0, len(letters), (5000, ORDER))]
        packed = np.zeros(len(drawn), np.uint64)
        for k in range(ORDER):
            packed = packed << _CHAR | drawn[:, k]
        return (own - np.log2(self.probabilities(packed)).mean()) / 2


class LanguageModels:
    """Models of several languages, in the order of ``langs``."""

    def __init__(self, langs: list[str], lang: np.ndarray, runs: np.ndarray, counts: np.ndarray):
        self.langs = langs
        self.models = [LanguageModel(runs[lang == i], counts[lang == i]) for i in range(len(langs))]
        self.limits = np.array([m.limit for m in self.models])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and rejection of every text."""
        words = _letters(texts)
        packed, owner, sizes = _runs(words.vocabulary)
        kinds, place = np.unique(packed, return_inverse=True)
        rows, n = words.rows(), len(texts)
        length = np.bincount(rows, weights=sizes[words.codes], minlength=n)
        entropy = np.zeros((n, len(self.langs)))
        for i in range(len(self.langs)):
            bits = -np.log2(self.models[i].probabilities(kinds))
            of_word = np.bincount(owner, weights=bits[place], minlength=len(sizes))
            entropy[:, i] = np.bincount(rows, weights=of_word[words.codes], minlength=n) / np.maximum(length, 1)
        if not self.langs:
            return [UNKNOWN] * n, np.zeros(n), np.ones(n, bool)
        best = entropy.argmin(1)
        least = entropy[np.arange(n), best]
        score = 1 / np.exp2(-EVIDENCE * (entropy - least[:, None])).sum(1)
        empty = ~pc.match_substring_regex(pc.fill_null(texts, ""), r"\pL").to_numpy(zero_copy_only=False)
        names = [UNKNOWN if e else self.langs[b] for b, e in zip(best, empty)]
        return names, np.where(empty, 0.0, score), empty | (least > self.limits[best])


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at] * (keys[at] == wanted)


def learn(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModels:
    """Models of every language in ``labelled`` (text, lang).

    Of a language with more rows, about ``documents_per_language`` are learned
    from whole, chosen by a hash of all columns, so that the models do not grow
    with the corpus. Rows with a null text or language teach nothing; without
    any labelled text there is no language to predict.
    """
    known = labelled.where("text is not null and lang is not null").withColumn("_chance", F.xxhash64(*labelled.columns) / 2.0**64 + 0.5)
    shares = known.groupBy("lang").agg((documents_per_language / F.count("*")).alias("_share"))  # a row per language
    sample = known.join(F.broadcast(shares), "lang").where("_chance <= _share").select("text", "lang")
    counts = sample.mapInArrow(_count_runs, "lang string, run bigint, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    rows = counts.toArrow().combine_chunks()
    names = pc.unique(rows.column("lang")).sort()
    lang = pc.index_in(rows.column("lang"), names).to_numpy()
    return LanguageModels(names.to_pylist(), lang, rows.column("run").to_numpy().view(np.uint64), rows.column("n").to_numpy())


def identify(docs: DataFrame, models: LanguageModels, names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """Add the language, a score (0 to 1) and whether it is rejected to
    ``docs`` under ``names``, judged by the column ``text`` alone. A text that
    is null or has no letter gets ``und``, score 0 and is rejected. Columns of
    those names are replaced."""
    added = list(names)
    kept = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                found = shared.value.predict(part.column("text"))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found)], [*part.schema.names, *added])

    schema = StructType([*kept.schema, *(StructField(n, t) for n, t in zip(added, (StringType(), DoubleType(), BooleanType())))])
    return kept.mapInArrow(run, schema)
