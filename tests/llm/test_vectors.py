"""Vector codes and whitening, against plain versions in exact arithmetic and
another library's solver. Vectors are made up for the tests."""

import hashlib
from math import floor, inf, nan

import numpy as np
import pytest

from eventlens.llm import vector_codes, vectors, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, x int"


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors, some of them twice, and odd rows."""
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(12, 8))[rng.integers(0, 12, 700)] + rng.normal(size=(700, 8)) / 5).astype(np.float32).tolist()
    made += made[:40] + [None, [nan] * 8, [1.0] * 7 + [None], [inf] * 8, [0.5] * 3, []]
    return [(i, v, None if i % 7 == 0 else i % 3, "old", 1) for i, v in enumerate(made)]


def _kept(rows, scale):
    good = [(r[0], r[1], r[2]) for r in rows if r[1] is not None and all(c is not None and abs(c) < inf for c in r[1])]
    return [(i, [floor(float(c) * scale) for c in v] + [0] * (8 - len(v)), label) for i, v, label in good]


def test_codes_equal_those_of_a_full_search(spark, rows):
    kept = _kept(rows, 1024)
    cut = lambda x: [x[p : p + 2] for p in range(0, 8, 2)]
    books = [[cut(x)[p] for _, x, _ in kept[:256]] for p in range(4)]
    apart = lambda a, b: sum((m - n) ** 2 for m, n in zip(a, b))
    nearest = lambda part, book: min((apart(part, entry), i) for i, entry in enumerate(book))
    for _ in range(4):
        for p, book in enumerate(books):
            own = {}
            for _, x, _ in kept:
                own.setdefault(nearest(cut(x)[p], book)[1], []).append(cut(x)[p])
            for i, parts in own.items():
                book[i] = [sum(c) // len(parts) for c in zip(*parts)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    expected, by_label = {}, {}
    for i, x, label in kept:
        found = [nearest(part, book) for part, book in zip(cut(x), books)]
        expected[i] = "".join(f"{n:02x}" for _, n in found), sum(d for d, _ in found), label
        by_label[label] = by_label.get(label, 0) + expected[i][1]
    got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(i, code, error, by_label[label], digest) for i, (code, error, label) in expected.items()}


def test_a_code_stands_for_the_nearest_entries(spark, rows):
    whole = vectors.whole_vectors(spark.createDataFrame(rows, SCHEMA), "embedding", 1024, 4).select("vec_id", "label", "x")
    books = vector_codes.learn_codebooks(whole, entries=16, rounds=2)
    x = {r.vec_id: r.x for r in whole.collect()}
    for row in vector_codes.encode(whole, books).collect():
        assert sum((a - b) ** 2 for a, b in zip(x[row.vec_id], vector_codes.decode(row.code, books))) == row.error


def test_equal_distances_go_to_the_lower_entry():
    rng = np.random.default_rng(4)
    entries, parts = rng.integers(0, 3, (200, 3)), rng.integers(0, 4, (500, 3))
    best, least = vector_codes.Codebook(entries).nearest(parts.astype(float))
    full = ((parts[:, None] - entries[None]) ** 2).sum(2)
    assert (best == full.argmin(1)).all() and (least == full.min(1)).all()


def test_whitened_vectors_equal_those_of_another_solver(spark, rows):
    kept = [(i, [c + 1_000_000 for c in x]) for i, x, _ in _kept(rows, 64)]
    distinct = sorted({tuple(x) for _, x in kept})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[(n * c - s) / n for c, s in zip(x, sums)] for x in distinct])
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions.T[::-1]
    got = {(r.vec_id, r.component): r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(i, k) for i, _ in kept for k in range(1, 9)}
    for k in range(8):
        own = [np.array([(n * c - s) / n for c, s in zip(x, sums)]) @ directions[k] / variances[k] ** 0.5 for _, x in kept]
        found = [got[i, k + 1].whitened for i, _ in kept]
        assert np.allclose(np.array(found) * np.sign(np.dot(found, own)), own, atol=1e-9)
    for i, x in kept:
        row = got[i, 2]
        assert row.n == n and row.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
        assert abs(row.explained / (variances[1] / variances.sum()) - 1) < 1e-12 and row.identity_error < 1e-12


@pytest.mark.parametrize("case", ["graded", "repeated", "without variance", "equal values", "one dimension"])
def test_singular_vectors(case):
    rng = np.random.default_rng(5)
    table = {
        "graded": rng.normal(size=(90, 30)) * 10.0 ** -np.arange(30),
        "repeated": np.repeat(rng.normal(size=(90, 5)), 3, axis=1),
        "without variance": np.hstack([rng.normal(size=(90, 4)), np.zeros((90, 4))]),
        "equal values": np.vstack([np.eye(9), -np.eye(9)]),
        "one dimension": rng.normal(size=(90, 1)),
    }[case]
    triangle = np.linalg.qr(table, mode="r")
    found = whitening.whitening_of(triangle, len(table), np.zeros(table.shape[1]), 16)
    exact = np.linalg.svd(table, compute_uv=False)
    size = int((exact**2 > whitening.NOTHING * exact[0] ** 2).sum())
    assert len(found.variances) == min(16, size)
    assert np.allclose(np.sqrt(found.variances * len(table)), exact[:16][: len(found.variances)], rtol=1e-9)
    assert np.allclose(found.directions @ found.directions.T, np.eye(len(found.variances)), atol=1e-12)
    assert np.allclose(table.T @ (table @ found.directions.T), found.directions.T * found.variances * len(table), atol=1e-12 * exact[0] ** 2)


def test_very_far_vectors_have_exact_deviations_or_none():
    model = whitening.Whitening(10**9, np.array([0]), np.zeros((0, 1)), np.zeros(0), 0.0)
    assert model.deviations(np.array([[1], [3], [4]])) == [10**18, 9 * 10**18, None]


def test_tables_without_usable_vectors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    for odd in (table.limit(0), table.where("vec_id between 740 and 743"), table.where("vec_id = 745")):
        assert whitening.whiten(odd).count() == 0
        assert vector_codes.compress(odd).count() == odd.where("vec_id = 745").count()
