"""The stages of the corpus pipeline in a row, over texts made up for the test."""

import random

import pytest

import corpus_pipeline

KINDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"]}


@pytest.fixture(scope="module")
def rng():
    return random.Random(21)


def _text(rng, lang, n=60):
    return " ".join("".join(rng.choices(KINDS[lang], k=3)) for _ in range(n))


def test_what_stays_and_what_goes(spark, scratch_dir, rng):
    item, key = _text(rng, "aa", 20), f"{rng.getrandbits(160):040x}"
    plain = [(i, _text(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd = [
        (None, _text(rng, "aa"), None),  # stays without an id
        (7, f"{_text(rng, 'aa', 9)} {item} {_text(rng, 'aa', 9)}", "aa"),  # holds a benchmark item and shares an id
        (50, plain[4][1], "aa"),  # a copy
        (51, f"{plain[5][1]} schung", "bb"),  # a near copy
        (52, None, "aa"), (53, "12 \u2764\ufe0f", "aa"), (54, "", None),  # no language
        (55, f"{_text(rng, 'bb')} token = {key}", "bb"),  # its key is masked
    ]
    schema = "doc_id bigint, text string, lang string, score double, secrets string"
    docs = spark.createDataFrame([(*row, 0.25, "kept") for row in [*plain, *odd]], schema)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert docs.columns == ["doc_id", "text", "lang", "score", "secrets"]
    kept = {(r.doc_id, r.text) for r in docs.collect()}
    masked = odd[7][1].replace(f"token = {key}", "[SECRET]")
    assert kept == {row[:2] for row in [*plain, odd[0]]} | {(55, masked)}
    assert {(r.score, r.secrets) for r in docs.collect()} == {(0.25, "kept")}
    tokens = corpus_pipeline.encode(spark, docs, scratch_dir)
    assert tokens.count() == len(kept)


def test_empty_tables(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch_dir)
        assert docs.count() == 0
