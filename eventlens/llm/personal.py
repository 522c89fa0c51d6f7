"""Personal data in texts, and the words that would give it away.

Mail addresses, network addresses, card and phone numbers are found by
pattern. Removing them is not enough where another word still points at them:
how strongly a word reveals an entity is estimated over the whole corpus, as
the information that the word gives about the entity (their pointwise mutual
information) over all the information in it. Words that reach the disclosure
threshold are returned as spans too, wherever they stand in any document, to be
generalised or removed with the entity.

Only DataFrame functions are used; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import SPAN, as_text, blank_spans, count_kind, find_spans, in_order, mask_spans
from eventlens.workspace import run_dir

KINDS = ["email", "ip", "card", "phone", "term"]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"(?<![\pL\pN])\pL{3,}+(?![\pN@])"

# Share of the information in an entity that a disclosing word gives, and the
# least probability of the entity where the word stands.
DISCLOSURE, CERTAINTY = 0.8, 0.5
# Words in more than one document of so many are common.
COMMON = 2000
MASK = "[PRIVATE]"


def _luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    digit = lambda i: F.substring(turned, i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 1, digit(i)).otherwise(digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), lambda acc, i: acc + doubled(i)) % 10 == 0


def _card(hit: Column) -> Column:
    digits = F.translate(hit, " -", "")
    return F.when(F.length(digits).between(13, 19), _luhn(digits))


def _ip(hit: Column) -> Column:
    small = lambda part: F.ltrim(part, F.lit("0"))
    return F.forall(F.split(hit, r"\."), lambda part: (F.length(small(part)) < 3) | ((F.length(small(part)) == 3) & (small(part) <= "255")))


def base_spans(text: Column) -> Column:
    """Spans of the patterns; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    digits = lambda hit: F.length(F.regexp_replace(hit, "[^0-9]", ""))
    return F.concat(
        find_spans(text, "email", EMAIL),
        find_spans(text, "ip", IP, _ip),
        find_spans(text, "card", CARD, _card),
        find_spans(text, "phone", PHONE, lambda hit: digits(hit).between(9, 15)),
    )


def _words(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def revealing_terms(found: DataFrame, counts: DataFrame, total: int, disclosure: float = DISCLOSURE, certainty: float = CERTAINTY) -> DataFrame:
    """The words (``term``, in lower case) that disclose an entity.

    ``found`` has a row key, private (spans) and, where there are any, the
    words around them; ``counts`` the number of documents with each word, of
    ``total``. An entity is a distinct value. Documents are counted: with the
    word, with the entity, and with both. The share of a word's documents that
    hold the entity is estimated as if one more document had the word, and the
    entity as often as any document has. So a few documents are enough for
    words that hardly occur elsewhere, but not in a corpus too small to tell.
    A word that leaves more than even odds against the entity discloses
    nothing, however large the corpus.
    """
    holders = found.where(F.size("private") > 0).dropDuplicates(["key"])
    values = holders.select("key", F.explode(F.array_distinct(F.transform("private", lambda s: s["hit"]))).alias("entity"))
    entities = values.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("key")).alias("place"))
    # entities that stand in the same documents are disclosed by the same words
    places = values.join(entities.where(F.col("with_entity") < total), "entity").select("key", "with_entity", "place").distinct()
    pairs = places.join(holders.select("key", F.explode("words").alias("term")), "key").groupBy("with_entity", "place", "term").agg(F.count("*").alias("both"))
    share = F.col("with_entity") / F.lit(total)
    # log(estimate / share) >= disclosure * log(1 / share) and estimate >= certainty, solved for the documents with the word
    most = (F.col("both") + share) / F.greatest(F.pow(share, F.lit(1 - disclosure)), F.lit(certainty)) - 1
    limits = pairs.groupBy("term").agg(F.max(most).alias("most"))
    return limits.join(counts, "term").where("with_term <= most").select("term")


def _term_spans(texts: DataFrame, terms: DataFrame, common: DataFrame) -> DataFrame:
    """key and the spans of ``terms`` outside other private spans, for all
    documents that have any. ``common`` words are no terms and are sorted out
    before the join."""
    words = texts.select("key", F.explode(_words(F.col("text"))).alias("term")).join(F.broadcast(common), "term", "left_anti")
    holding = words.join(terms.hint("merge"), "term", "left_semi").select("key").distinct()
    placed = texts.join(holding, "key", "left_semi").dropDuplicates(["key"]).withColumn("private", base_spans(F.col("text")))
    placed = placed.withColumn("text", blank_spans(F.col("text"), F.col("private"))).select("key", F.explode(find_spans(F.col("text"), "term", WORD)).alias("span"))
    placed = placed.withColumn("term", F.lower("span.hit")).join(F.broadcast(common), "term", "left_anti")
    return placed.join(terms.hint("merge"), "term", "left_semi").groupBy("key").agg(F.collect_list("span").alias("terms"))


def with_private(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``private`` spans of every document of ``docs`` (doc_id, text): structs
    of kind, start, end and hit, by kind then start.

    Returns doc_id and private, a row for each row of ``docs``, repeated or
    without a doc_id or not. Null and empty texts have no spans. Other columns
    are ignored.
    """
    found, terms = _find(docs.select("doc_id", "text"), disclosure)
    spans = in_order(F.concat("private", F.coalesce("terms", F.array().cast(SPAN))), KINDS, start_first=False)
    return found.join(terms, "key", "left").select("doc_id", spans.alias("private"))


def _find(docs: DataFrame, disclosure: float) -> tuple[DataFrame, DataFrame]:
    """Pattern spans of each row, and the spans of disclosing words by key."""
    spark = docs.sparkSession
    texts = docs.select("doc_id", _key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    folder = run_dir(spark, "personal")
    around = F.when(F.size("private") > 0, _words(blank_spans(F.col("text"), F.col("private"))))
    texts.withColumn("private", base_spans(F.col("text"))).select("doc_id", "key", "private", around.alias("words")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    total = found.count()
    texts.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    revealing_terms(found, counts, total, disclosure).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    # at most as many words as COMMON documents have
    common = counts.where(F.col("with_term") > total / COMMON).select("term").join(terms, "term", "left_anti")
    return found, _term_spans(texts, terms, common)


def _key() -> Column:
    """A key that only rows of the same doc_id and text share."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))


def sanitize(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with personal data and the words that disclose it replaced by
    ``[PRIVATE]`` in ``text``."""
    _, terms = _find(docs.select("doc_id", "text"), disclosure)
    found = docs.withColumn("_key", _key()).join(terms.toDF("_key", "_terms"), "_key", "left")
    spans = F.concat(base_spans(F.col("text")), F.coalesce("_terms", F.array().cast(SPAN)))
    return found.withColumn("text", mask_spans(F.col("text"), spans, MASK)).select(docs.columns)


def report(found: DataFrame) -> DataFrame:
    """Counts, a digest of the pattern spans and all spans, per row of
    :func:`with_private`."""
    base = F.filter("private", lambda s: s["kind"] != "term")
    counts = [count_kind(F.col("private"), k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("private")).alias("spans"), counts[4], F.size("private").cast("bigint").alias("n_spans"))
