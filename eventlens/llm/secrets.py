"""Secrets in texts: known formats, and strings that look random.

Assignments of passwords or tokens, access keys and long hexadecimal strings
are found by pattern. Other keys are told from ordinary identifiers by two
character Markov models, one of random strings and one of words, compared by
their log-likelihood ratio per character. Both are learned from labelled
samples: the values found by pattern, and the words around them.

Only DataFrame functions are used; no Python runs on the rows.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import as_text, blank_spans, count_kind, find_spans, in_order, mask_spans, once

KINDS = ["assign", "access", "hex", "random"]
BASE = KINDS[:3]
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+"
MASK = "[SECRET]"

# Characters of the models; every other one counts as the last.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# The sample of labelled strings: documents at most, chosen by a hash of their text.
SAMPLE_DOCUMENTS = 20_000
# Log-likelihood ratio (natural logarithm) that a random string reaches: in all,
# which asks more of each character of a short one, and per pair of characters.
EVIDENCE, MARGIN = 20.0, 1.3


def base_spans(text: Column) -> Column:
    """Spans of the known formats; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(
        find_spans(text, "assign", ASSIGN, lambda hit: F.length(F.regexp_extract(hit, ASSIGN, 1)) >= 6),
        find_spans(text, "access", "AKIA[A-Z0-9]++", lambda hit: F.length(hit) >= 20),
        find_spans(text, "hex", "(?<![0-9a-f])[0-9a-f]{24,}+"),
    )


def learn_ratios(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[float]:
    """The log-likelihood ratio, random over ordinary, of every pair of
    characters of ``ALPHABET``, row by row.

    Random strings are the values of the known formats, ordinary ones the
    words of the same sample of at most about ``sample_documents`` documents.
    Counts are smoothed, random strings towards equal chances, so that a
    sample without secrets still gives usable ratios.
    """
    width = len(ALPHABET) + 1
    share = min(1.0, sample_documents / max(1, docs.count()))
    sampled = docs.where("text is not null").where(F.xxhash64("text") / 2.0**64 + 0.5 <= share)
    labelled = sampled.select("text", base_spans(F.col("text")).alias("spans")).select(
        F.explode(
            F.concat(
                F.transform("spans", lambda s: F.struct(F.lit(True).alias("random"), F.regexp_extract(s["hit"], r"([A-Za-z0-9+/_=-]+)[.]*$", 1).alias("word"))),
                F.transform(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9_])[A-Za-z_]{4,}+(?![0-9])"), F.lit(0)), lambda w: F.struct(F.lit(False).alias("random"), w.alias("word"))),
            )
        ).alias("x")
    )
    words = labelled.groupBy("x.random", "x.word").agg(F.count("*").alias("n"))
    pairs = words.select("random", "n", F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("pair")).where("length(pair) = 2")
    # at most one row per class and pair of 67 characters
    counted = pairs.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect()
    place = {c: i for i, c in enumerate(ALPHABET)}
    tables = {kind: [[1.0] * width for _ in range(width)] for kind in (True, False)}
    for row in counted:
        a, b = (place.get(c, width - 1) for c in row.pair)
        tables[row.random][a][b] += row.n
    chance = lambda kind, a, b: tables[kind][a][b] / sum(tables[kind][a])
    return [log(0.5 * chance(True, a, b) + 0.5 / width) - log(chance(False, a, b)) for a in range(width) for b in range(width)]


def _ratio(word: Column, ratios: Column) -> Column:
    """Log-likelihood ratio over all pairs of characters of ``word``."""
    width = len(ALPHABET) + 1
    codes = F.lit([ALPHABET.find(chr(i)) % width for i in range(128)])
    code = lambda c: F.element_at(codes, F.ascii(c) + 1)
    pairs = lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: F.element_at(ratios, a * width + b + 1))
    return F.aggregate(once(F.transform(F.split(word, ""), code), pairs), F.lit(0.0), lambda total, ratio: total + ratio)


def with_secrets(docs: DataFrame, ratios: list[float], name: str = "secrets") -> DataFrame:
    """Add ``name`` to ``docs``: structs of kind, start, end and hit by start.
    Kinds are those of the known formats and ``random``, for other strings
    whose ratio reaches ``EVIDENCE`` and ``MARGIN``. A null text has none."""
    table = F.lit(ratios)
    text = F.coalesce("text", F.lit(""))
    random = lambda hit: _ratio(hit, table) >= F.greatest(F.lit(EVIDENCE), MARGIN * (F.length(hit) - 1))
    together = lambda base: F.concat(base, find_spans(blank_spans(text, base), "random", CANDIDATE, random))
    return docs.withColumn(name, in_order(once(base_spans(F.col("text")), together), KINDS, start_first=True))


def mask_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``."""
    return with_secrets(docs, ratios, "_secrets").withColumn("text", mask_spans(F.col("text"), F.col("_secrets"), MASK)).drop("_secrets")


def report(found: DataFrame) -> DataFrame:
    """Counts, a digest of the spans of known formats and all spans, per row
    of :func:`with_secrets`."""
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"), counts[3])
