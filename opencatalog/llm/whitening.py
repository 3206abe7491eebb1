"""Whitening embeddings along their greatest principal components.

The covariance is summed by tasks in whole numbers, so it is exact however the
rows are dealt.  Its greatest eigenvalues lie in an interval that a contour in
the complex plane encloses: the resolvent, integrated along the contour by a
quadrature of shifted solves, projects onto exactly their eigenvectors, and a
Rayleigh-Ritz step extracts these.  Counts of eigenvalues from the signs of
shifted pivots (the matrix's inertia) place the interval and verify that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opencatalog.llm.storage import stored

# Steps of the grid that entries are rounded down to, per unit.
GRID = 256
COMPONENTS = 4
# Points of the quadrature on the upper half of the contour.
NODES = 12
# Sums of whole numbers below this are exact in double precision.
EXACT = 1 << 53


def on_grid(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, grid points as rows) of the vectors that hold finite numbers only, by length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
        finite = np.isfinite(entries).all(axis=1)
        yield rows[finite], np.floor(entries[finite] * GRID).astype(np.int64)


def distinct_points(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Each distinct grid point once, as the bytes of its 64-bit entries."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, x in on_grid(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary())], names=["point"])

    return vectors.select(column).mapInArrow(points, "point binary").distinct()


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(batch.num_rows, -1)


def products(x: np.ndarray) -> np.ndarray:
    """The exact sum of each row's outer product with itself, as Python integers."""
    most = int(np.abs(x).max())
    rows = EXACT // max(most * most, 1)
    if not rows:
        whole = x.astype(object)
        return whole.T @ whole
    parts = [x[i : i + rows].astype(np.float64) for i in range(0, len(x), rows)]
    return sum((p.T @ p).astype(np.int64).astype(object) for p in parts)


def exact_sums(points: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(number of points, their sum, the sum of their outer products), all exact."""
    upper = np.triu_indices(size + 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _matrices(batches):
            # A constant entry beside the point's own makes one matrix hold all three sums.
            total = products(np.hstack([np.ones((len(x), 1), np.int64), x])) + (0 if total is None else total)
        if total is not None:
            values = pa.array([Decimal(v) for v in total[upper]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), values], names=["place", "total"])

    by_place = points.mapInArrow(sums, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    whole = np.zeros((size + 1, size + 1), object)
    for r in by_place.collect():
        i, j = upper[0][r["place"]], upper[1][r["place"]]
        whole[i, j] = whole[j, i] = int(r["total"])
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


class Inertia:
    """Counts a symmetric matrix's eigenvalues above a shift by the signs of its pivots."""

    def __init__(self, matrix: np.ndarray):
        # Householder reflections leave a diagonal and its neighbour, from which pivots take linear time.
        a = matrix.copy()
        for k in range(len(a) - 2):
            v = a[k + 1 :, k].copy()
            length = np.linalg.norm(v)
            if length == 0:
                continue
            v[0] += np.copysign(length, v[0])
            v /= np.linalg.norm(v)
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        self.diagonal, self.beside = np.diag(a).tolist(), np.diag(a, 1).tolist()
        self.least = np.finfo(float).tiny ** 0.5
        self.bound = float(np.abs(matrix).sum(axis=1).max(initial=0))

    def above(self, shift: float) -> int:
        pivot, n = self.diagonal[0] - shift, 0
        for d, b in zip(self.diagonal[1:], self.beside):
            n += pivot > 0
            pivot = d - shift - b * b / (pivot if abs(pivot) > self.least else self.least)
        return n + (pivot > 0)

    def eigenvalue(self, k: int) -> float:
        """About the ``k``-th greatest eigenvalue, by halving an interval."""
        low, high = -self.bound, self.bound
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return (low + high) / 2


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Fewer come back when fewer are above rounding error.  Each vector's largest
    entry is positive.
    """
    inertia, size = Inertia(matrix), len(matrix)
    rounding = inertia.bound * size * np.finfo(float).eps
    k = min(k, inertia.above(rounding)) if inertia.bound else 0
    if not k:
        return np.zeros(0), np.zeros((size, 0))
    top, wanted = inertia.eigenvalue(1), k
    # Equal eigenvalues stay on one side of the interval's end.
    while wanted < size and inertia.eigenvalue(wanted) - inertia.eigenvalue(wanted + 1) <= 1e-6 * top:
        wanted += 1
    below = inertia.eigenvalue(wanted + 1) if wanted < size else -top
    low = (inertia.eigenvalue(wanted) + below) / 2
    high = top + (top - low) / 8
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (nodes + 1) / 2)
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) for t in turns]
    basis = np.random.default_rng(0).normal(size=(size, min(size, 2 * wanted + 4)))
    values, vectors, error = np.zeros(0), basis, np.inf
    for _ in range(100):
        # The lower half of the contour adds the complex conjugates.
        projected = sum(w / 2 * radius * (t * (inverse @ basis)).real for w, t, inverse in zip(weights, turns, inverses))
        orthonormal, _ = np.linalg.qr(projected)
        ritz, small = np.linalg.eigh(orthonormal.T @ matrix @ orthonormal)
        basis = (orthonormal @ small)[:, ::-1]
        values, vectors = ritz[::-1][:wanted], basis[:, :wanted]
        before, error = error, np.abs(matrix @ vectors - vectors * values).max()
        if error <= rounding and error >= before / 2:
            break
    if error > 10 * rounding or (values > low).sum() != inertia.above(low):
        raise ArithmeticError("the eigenvalues found are not those that the matrix has in the interval")
    vectors = vectors[:, :k]
    return values[:k], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])


def identity_error(points: DataFrame, mean: np.ndarray, scaled: np.ndarray) -> float:
    """The largest absolute entry of the whitened points' covariance minus the identity."""
    k = scaled.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for x in _matrices(batches):
            w = np.hstack([np.ones((len(x), 1)), (x - mean) @ scaled])
            total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "total"])

    total = np.zeros((k + 1) ** 2)
    for r in points.mapInArrow(sums, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        total[r["place"]] = r["total"]
    total = total.reshape(k + 1, k + 1) / total[0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max(initial=0))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the greatest principal components, each scaled to variance 1.

    One row per vector and component: vec_id, component (from 1), n (distinct
    grid points, which the components are fitted on), deviation (squared distance
    from their mean, times n squared; null if beyond 64 bits), whitened,
    explained (the component's share of the variance) and identity_error.

    Vectors that are null, empty, or hold null or non-finite entries give no
    rows, nor do those of another length than most distinct points (of lengths
    equally common, the greatest counts).  Repeated rows and ids give rows each.
    There are fewer components where the points span fewer dimensions, and none for an
    empty table or equal vectors.  Columns other than vec_id and embedding are ignored.
    """
    source = vectors.select("vec_id", "embedding")
    kind = source.schema["vec_id"].dataType.simpleString()
    points = stored(distinct_points(source), "grid_points")
    sizes = points.groupBy((F.octet_length("point") / 8).cast("int").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = most["size"] if most else 0
    points = points.filter(F.octet_length("point") == 8 * size)
    n, total, outer = exact_sums(points, size) if size else (0, np.zeros(0, object), np.zeros((0, 0), object))
    # Whole numbers until the last division, which rounds once; this equals centring before multiplying.
    covariance = ((n * outer - np.outer(total, total)) / (n * n or 1)).astype(np.float64)
    values, axes = leading_eigenvectors(covariance, components) if size else (np.zeros(0), np.zeros((0, 0)))
    scaled, k = axes / np.sqrt(values), len(values)
    mean = np.array([t / n for t in total], np.float64)
    error = identity_error(points, mean, scaled) if k else 0.0
    explained = values / np.trace(covariance) if k else values

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in on_grid(batch.column(1)):
                if not k or x.shape[1] != size or not len(x):
                    continue
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows[each])), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), n, np.int64)), _deviation(x, n, total).take(pa.array(each)),
                        pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return source.mapInArrow(
        whiten, f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )


def _deviation(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Per row the sum of (n * x - total)^2, exactly; null if beyond 64 bits."""
    furthest = n * int(np.abs(x).max()) + max(map(abs, total))
    if furthest * furthest * x.shape[1] < 1 << 63:
        return pa.array(((n * x - total.astype(np.int64)) ** 2).sum(axis=1))
    exact = ((n * x.astype(object) - total) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 1 << 63 else None for v in exact], pa.int64())
