"""SimHash fingerprints and their links, against comparing every pair. Texts are
made up for the tests."""

import random

import pytest
import xxhash

from eventlens.llm import simhash


def _fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, budget=2):
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if (a ^ b).bit_count() <= budget and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\n", "ONE", "one", "One two", "ÉÈ é", "same words here " * 400, "x" * 100_000]
    for _ in range(25):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(3, 400))]
        for _ in range(rng.choice([1, 6])):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "Edited"
    prints = [_fingerprint(t) for t in texts]
    groups = _groups(prints)
    assert 20 < len(set(groups)) < len(set(prints))
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, groups))}


@pytest.mark.parametrize("pair_size", [10_000, 20])
def test_crowded_nodes_are_walked_further(spark, pair_size):
    rng = random.Random(12)
    flip = lambda x, bits: x ^ sum(1 << b for b in rng.sample(range(64), bits))
    centre = rng.getrandbits(64)
    values = sorted({centre, *(flip(centre, rng.randint(1, 5)) for _ in range(150)), *(rng.getrandbits(64) for _ in range(100))})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.close_links(spark.createDataFrame(signed, "fingerprint bigint"), pair_size=pair_size).collect()
    pairs = [tuple(values.index(x % (1 << 64)) for x in link) for link in links]
    root = list(range(len(values)))
    for i, j in pairs:
        low, high = sorted((root[i], root[j]))
        root = [low if r == high else r for r in root]
    assert root == _groups(values)


def test_repeated_rows_and_rows_without_id_stay(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "other words stand here")]
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert simhash.near_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
