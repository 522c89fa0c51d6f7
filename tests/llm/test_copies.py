"""Repeated runs, near copies, leaks, fingerprints and languages, against
brute-force versions on small tables. Texts are made up for the tests."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from eventlens.llm import fingerprints, languages, leaks, repeats, similar
from eventlens.operators.graph import components


def _words(rng, n):
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts, exact and near copies, shared passages and odd rows."""
    rng = random.Random(5)
    made = [_words(rng, rng.randint(1, 200)) for _ in range(80)]
    passage = _words(rng, 40)
    made += [f"{_words(rng, 30)} {passage} {_words(rng, rng.randint(0, 30))}" for _ in range(20)]
    for base in made[:30]:
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        made += [base, " ".join(words)]
    return [None, "", " \n", "one two", "one two", "same " * 60, *made]


@pytest.fixture()
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, places int")


def test_repeated_runs_equal_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        covered = set()
        for at in range(len(words) - 19):
            run = tuple(words[at : at + 20])
            if run in seen:
                covered.update(range(at, at + 20))
            seen.add(run)
        expected[i] = (len(words), len(covered), " ".join(w for j, w in enumerate(words) if j not in covered))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()} == expected


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_classes_equal_brute_force(docs, texts):
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert {r.doc_id: r.class_id for r in similar.similar_classes(docs).collect()} == dict(enumerate(root))


@pytest.mark.parametrize("rows", [similar.COUNTED_ROWS, 4])
def test_links_are_counted_between_all_near_copies(spark, monkeypatch, rows):
    monkeypatch.setattr(similar, "COUNTED_ROWS", rows)
    rng, made = random.Random(9), []
    base = _words(rng, 120).split()
    for i in range(20):
        edited = list(base)
        for at in rng.sample(range(120), i % 4):
            edited[at] = f"changed{i}"
        made.append(" ".join(edited))
    sets = [_shingles(t) for t in made]
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    expected = {i: sum(alike(a, b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert len(set(expected.values())) > 2
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    assert {r.doc_id: r.n_links for r in similar.similar_classes(docs).collect()} == expected


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    rows = [(None, "a text of its own without id"), (7, "same text twice"), (7, "same text twice"), (None, "found with and without id"), (9, "found with and without id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 99)], "a bigint, b bigint")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(99, 99), (100, 99)}


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(500):
        item, text = ([rng.randint(0, 3) for _ in range(rng.randint(low, 80))] for low in (1, 0))
        assert leaks.edit_distance(item, text)[0] == _distance(item, text)


def test_leaks_are_found_within_the_edit_budget(spark):
    rng = random.Random(6)
    items = [_words(rng, 30) for _ in range(10)] + [None, "", "not there"]
    docs = []
    for i, item in enumerate(items[:10]):
        words = item.upper().split()
        for at in rng.sample(range(30), i):
            words[at] = "edited"
        docs.append(f"{_words(rng, 20)}, {'; '.join(words)}! {_words(rng, 20)}")
    frame = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} bigint, text string")
    found = leaks.find_leaks(frame([*docs, None, ""], "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(i, i, i) for i in range(5)]


def test_short_items_and_scripts_without_spaces(spark):
    items = [(0, "capital of France"), (1, "\u4eca\u65e5\u306f\u3044\u3044\u5929\u6c17\u3067\u3059\u306d"), (2, "which of the following is a metal gold silver or wood")]
    docs = [(0, "The capital, of FRANCE!", 1), (None, f"\u3042{items[1][1]}\u3042", 2), (0, "capital city of France", 3), (0, "which of the following is a prime", 4)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()} == {(0, 0), (None, 1)}
    assert {r.item_id for r in leaks.without_leaks(docs, items).collect()} == {3, 4}


def test_fingerprints_follow_edits(spark, docs, texts):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs).collect()}
    assert len(set(found.values())) == len({t or "" for t in texts})
    rng = random.Random(7)
    before = "\n".join(_words(rng, 30) for _ in range(20))
    after = before[:1000] + "X" + before[1001:]
    a, b, other = fingerprints.Trees(pa.array([before, after, _words(rng, 600)])).fingerprints()
    assert fingerprints.likeness(a, a) == 1 and 0.9 < fingerprints.likeness(a, b) < 1 and fingerprints.likeness(a, other) < 0.2
    spans = fingerprints.edited_spans(before, after)
    assert any(x <= 1000 < y for x, y in spans) and sum(y - x for x, y in spans) < 100


def test_successors_follow_descending_ids(spark, docs, texts):
    rows = {r.doc_id: r for r in fingerprints.compare_with_successors(docs).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        assert rows[i].edited == text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert (rows[i].near_next == 1) == (text == after)
        kept, edits = len(text) - len(text) // 3, rows[i].edits
        assert bool(edits) <= (rows[i].edited != text)
        # an edit may change the piece that it starts in, which ends at a word
        assert all(0 <= a < b <= len(rows[i].edited) and b >= kept for a, b in edits)


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"]}
    text = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(30))
    rows = [(lang, text(lang)) for lang in kinds for _ in range(40)]
    models = languages.learn(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    tested = [(text("aa"), "aa"), (text("bb").upper(), "bb"), (None, "und"), ("12 !", "und"), ("", "und"), ("\u2764\ufe0f \u0301", "und")]
    docs = spark.createDataFrame([(t, w, 0.5) for t, w in tested], "text string, wanted string, score double")
    for row in languages.identify(docs, models).collect():
        assert row.lang_pred == row.wanted and 0 <= row.score <= 1 and row.rejected == (row.wanted == "und")
    assert languages.identify(docs, languages.learn(docs.selectExpr("text", "null as lang").limit(0))).first().lang_pred == "und"


def test_a_small_language_is_learned_beside_one_with_millions_of_runs(spark):
    rng = random.Random(3)
    large = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(21_000)) for _ in range(100)]
    small = "kalomitu lokamitu tumikalo"
    models = languages.learn(spark.createDataFrame([*(("aa", t) for t in large * 2), ("bb", small)], "lang string, text string"))
    assert models.langs == ["aa", "bb"] and len(models.models[0].orders[0][0]) > 2_000_000
    assert models.predict(pa.array([small]))[0] == ["bb"]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeats.remove_repeats(none).count() == similar.similar_classes(none).count() == fingerprints.compare_with_successors(none).count() == 0


def test_a_bounded_number_of_documents_is_learned_from(spark):
    rows = spark.createDataFrame([(i, f"word{'abcdefghij'[i % 10]} text", "aa") for i in range(2000)] + [(0, "other", "bb")], "doc_id bigint, text string, lang string")
    models = languages.learn(rows, documents_per_language=200)
    first = models.models[0].orders[0][1]
    assert models.langs == ["aa", "bb"] and 120 * 11 < first.sum() < 280 * 11
