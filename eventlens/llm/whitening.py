"""Whitening of vectors: directions without correlation, each of variance one.

The directions are the right singular vectors of the centred vectors. Tasks
reduce their rows to a triangle by QR, block by block, and triangles are
reduced together, so the products of components that a covariance matrix sums
up, and the digits they lose, never occur. The last triangle is made bidiagonal
by Householder reflections. The dqds iteration then finds its singular values,
small ones as exactly as large ones, and a twisted factorisation at each value
gives its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vectors import matrix, whole_vectors
from eventlens.workspace import run_dir

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
ROWS_AT_ONCE = 1 << 13
# Squared singular values this small beside the largest are rounding errors.
NOTHING = 1e-20
_TINY = 1e-300
RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V of the upper bidiagonal matrix U'rV."""
    r, size = r.copy(), len(r)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(u)
        return u / length if length else u

    for k in range(size):
        u = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(u, u @ r[k:, k:])
        if k < size - 1:
            u = reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def squared_singular_values(q: list[float], e: list[float], shifted: float = 0.0) -> list[float]:
    """Squared singular values of the bidiagonal matrix with squared diagonal
    ``q`` and squared superdiagonal ``e``, plus ``shifted``.

    Each dqds pass moves all values down by a Newton step, which never passes
    the smallest one. Where the superdiagonal vanishes, the matrix is split.
    """
    values = []
    while q:
        cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= 1e-32 * (shifted + q[i])), None)
        if cut is not None:
            values += squared_singular_values(q[cut + 1 :], e[cut + 1 :], shifted)
            q, e = q[: cut + 1], e[:cut]
            continue
        if len(q) == 1:
            return [*values, shifted + q[0]]
        # the trace of the inverse, by the squared lengths of its columns
        trace, column = 0.0, 0.0
        for i, x in enumerate(q):
            column = (1 + (e[i - 1] * column if i else 0)) / x if x > _TINY else np.inf
            trace += column
        shift = 1 / trace
        d, new_q, new_e = q[0] - shift, [], []
        for i, x in enumerate(e):
            new_q.append(max(d, 0.0) + x)
            ratio = q[i + 1] / new_q[-1]
            new_e.append(x * ratio)
            d = max(d, 0.0) * ratio - shift
        q, e, shifted = [*new_q, max(d, 0.0)], new_e, shifted + shift
    return values


def singular_vector(diagonal: np.ndarray, above: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """Right singular vector of the bidiagonal matrix B for the squared
    singular value ``value``, at a right angle to ``others``.

    B'B - value is factorised from the top and from the bottom; the two meet at
    the place where they leave the least, and the vector follows from there.
    Equal or almost equal values have vectors with other meeting places.
    """
    size, q, e, beside = len(diagonal), diagonal**2, above**2, diagonal[:-1] * above
    apart = lambda x: x if abs(x) > _TINY else _TINY
    down, up = np.zeros(size), np.zeros(size)
    down_ratio, up_ratio = np.zeros(size - 1), np.zeros(size - 1)
    down[0], up[-1] = -value, q[-1] - value
    for i in range(size - 1):
        pivot = apart(down[i] + q[i])
        down_ratio[i] = beside[i] / pivot
        down[i + 1] = e[i] * (down[i] / pivot) - value
    for i in range(size - 2, -1, -1):
        pivot = apart(e[i] + up[i + 1])
        up_ratio[i] = beside[i] / pivot
        up[i] = q[i] * (up[i + 1] / pivot) - value
    best, most = None, -1.0
    for meeting in np.argsort(np.abs(down + up + value), kind="stable"):
        z = np.zeros(size)
        z[meeting] = 1
        for i in range(meeting - 1, -1, -1):
            z[i] = -down_ratio[i] * z[i + 1]
        for i in range(meeting, size - 1):
            z[i + 1] = -up_ratio[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z = z - (other @ z) * other
        kept = np.linalg.norm(z)
        if kept > most:
            best, most = z / max(kept, _TINY), kept
        if most > 0.5:
            break
    return best


@dataclass
class Whitening:
    """What whitening needs: ``n`` distinct vectors with ``sums`` per
    dimension, ``directions`` (rows) with their ``variances``, and the variance
    of all dimensions together."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (n * x - sums)^2 over the dimensions, exact; null where it
        exceeds 64 bits."""
        apart = self.n * x - self.sums
        if not len(x) or float(np.abs(apart).max()) ** 2 * x.shape[1] < 2**62:
            return (apart**2).sum(1).tolist()
        exact = [sum(int(c) ** 2 for c in row) for row in apart]
        return [d if d < 2**63 else None for d in exact]


def whitening_of(triangle: np.ndarray, n: int, sums: np.ndarray, most: int) -> Whitening:
    """Up to ``most`` directions of the vectors that ``triangle`` stands for.
    Directions in which they don't differ are left out."""
    diagonal, above, v = bidiagonal(triangle)
    values = np.sort(squared_singular_values((diagonal**2).tolist(), (above**2).tolist()))[::-1]
    chosen, vectors = [x for x in values[:most] if x > NOTHING * values[0]], []
    for value in chosen:
        vectors.append(singular_vector(diagonal, above, value, vectors))
    directions = np.array(vectors).reshape(-1, len(v)) @ v.T
    return Whitening(n, sums, directions, np.array(chosen) / n, float(values.sum()) / n)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _reduced(blocks: Iterator[np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    """One triangle for all blocks of rows."""
    triangle = None
    for block in blocks:
        stacked = block if triangle is None else np.vstack([triangle, block])
        triangle = np.linalg.qr(stacked, mode="r")
    if triangle is not None:
        square = np.zeros((width, width))
        square[: len(triangle)] = triangle
        yield pa.RecordBatch.from_arrays([pa.array([square.tobytes()], pa.binary())], ["triangle"])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors`` (distinct rows ``x`` of whole numbers);
    none without vectors. One square triangle reaches the driver."""
    width = F.size("x")
    width = (vectors.agg(F.max(width)).first()[0]) or 0
    if not width:
        return None
    row = vectors.agg(F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(width))).alias("sums")).first()
    plain = Whitening(row.n, np.array(row.sums, np.int64), np.zeros((0, width)), np.zeros(0), 0.0)
    own = lambda batches: _reduced((plain.centred(matrix(b.column("x"))) for b in _slices(batches)), width)
    joined = lambda batches: _reduced((np.frombuffer(t.as_buffer()).reshape(width, width) for b in batches for t in b.column("triangle")), width)
    triangles = vectors.select("x").mapInArrow(own, "triangle binary")
    triangles = triangles.repartition(isqrt(triangles.rdd.getNumPartitions()) + 1).mapInArrow(joined, "triangle binary")
    last = triangles.repartition(1).mapInArrow(joined, "triangle binary").first()
    return whitening_of(np.frombuffer(last.triangle).reshape(width, width), row.n, plain.sums, components)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus
    the identity, over ``vectors``."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in _slices(batches):
            y = model.whitened(matrix(batch.column("x")))
            total += np.vstack([y.T @ y, y.sum(0)])
        place = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(total.ravel())], ["place", "total"])

    rows = vectors.select("x").mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.array([r.total for r in sorted(rows, key=lambda r: r.place)]).reshape(size + 1, size) / model.n
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def whiten(rows: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``rows`` (vec_id and ``vector``) in up to ``components`` directions of
    falling variance, learned of all distinct vectors.

    Returns a row for each vector and direction: vec_id, component (from 1), n
    (distinct vectors), deviation, whitened, explained (the direction's share
    of all variance) and identity_error (how far the whitened vectors are from
    uncorrelated with variance one). Vectors that are null or not finite
    throughout have no rows. Repeated rows give repeated results but count once
    in learning. Directions without variance are left out: a table of equal
    vectors, or an empty one, gives an empty result.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "whitening")
    whole = whole_vectors(rows.select("vec_id", vector), vector, SCALE)
    whole.select("vec_id", F.transform("x", lambda c: c + OFFSET).alias("x")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    vectors.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    kind = dict(rows.dtypes)["vec_id"]
    model = fit(distinct, components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], f"vec_id {kind}, {RESULT}")
    error, size = identity_error(distinct, model), len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            x, count = matrix(batch.column("x")), batch.num_rows
            each = pa.array(np.repeat(np.arange(count), size))
            columns = [
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                pa.array(np.full(count * size, model.n)),
                pa.array(model.deviations(x), pa.int64()).take(each),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.variances / model.total, count)),
                pa.array(np.full(count * size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", *(c.split()[0] for c in RESULT.split(", "))])

    return vectors.mapInArrow(run, f"vec_id {kind}, {RESULT}")
