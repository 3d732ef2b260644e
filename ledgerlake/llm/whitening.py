"""Whitened embeddings: every vector on the leading components of the covariance, each with variance one.

The covariance is summed by Spark tasks. Its leading components come from FEAST contour integration: a
quadrature of complex shifted solves around an interval projects random vectors onto the eigenvectors whose
eigenvalues lie in it, and Rayleigh-Ritz extracts them. Inertia counts choose the interval and verify that
no eigenvalue in it is missed. Only matrices as wide as one vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps per unit that entries are rounded down to.
STEPS = 64
#: Entries beyond this size don't fit exact sums.
LARGEST_ENTRY = 2.0**40
#: Points of the quadrature on half of the contour.
POINTS = 16
EPS = np.finfo(float).eps


def steps_of(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as whole steps, a row each."""
    flat = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    if len(flat) and np.abs(flat).max() > LARGEST_ENTRY:
        raise ValueError(f"an embedding has an entry beyond {LARGEST_ENTRY:.0f}")
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(vectors), -1)


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector and entries are there and finite."""
    vector = F.col("embedding").cast("array<double>")
    broken = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return embeddings.select("vec_id", vector.alias("vector")).where(F.col("vector").isNotNull() & (F.size("vector") > 0)).where(~broken)


def sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors, and the exact sum of each dimension as whole numbers of any size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + steps_of(batch.column("vector")).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()])], ["n", "total"])

    parts = vectors.select("vector").mapInArrow(add, "n long, total array<long>").select("n", F.posexplode("total").alias("i", "total"))
    rows = parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    return (rows[0]["n"] if rows else 0), np.array([int(r["total"]) for r in rows], object)


def covariance(vectors: DataFrame, n: int, width: int, centred: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The covariance of what ``centred`` makes of the vectors. Each task adds up its rows, then each line of the matrix is added up."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(batch.column("vector"))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["i", "line"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, line in zip(batch.column("i").to_pylist(), batch.column("line").to_pylist(), strict=True):
                lines[i] = lines.get(i, 0) + np.frombuffer(line)
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), pa.array([r.tobytes() for r in lines.values()], pa.binary())], ["i", "line"])

    lines = vectors.select("vector").mapInArrow(multiply, "i int, line binary").repartition("i").mapInArrow(add, "i int, line binary")
    found = np.stack([np.frombuffer(r["line"]) for r in sorted(lines.collect())]) / n
    return (found + found.T) / 2


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def above(tri: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues are greater: the inertia of the shifted matrix, by the signs of its pivots."""
    diagonal, off = tri
    count, pivot = np.zeros(len(shifts), np.int64), np.ones(len(shifts))
    tiny = EPS * EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    for d, o in zip(diagonal, np.concatenate([[0.0], off]), strict=True):
        pivot = d - shifts - o * o / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def eigenvalues_by_rank(tri: tuple[np.ndarray, np.ndarray], ranks: np.ndarray, limit: float) -> np.ndarray:
    """The eigenvalues of these ranks, 1 for the greatest, by halving intervals between ``-limit`` and ``limit``."""
    low, high = np.full(len(ranks), -limit), np.full(len(ranks), limit)
    for _ in range(60):
        middle = (low + high) / 2
        more = above(tri, middle) >= ranks
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors, as columns, of up to ``most`` components that aren't zero up to rounding."""
    width, limit = len(matrix), 2 * np.abs(matrix).sum(axis=1).max(initial=0)
    tri = tridiagonal(matrix)
    zero = 4 * width * EPS * limit
    most = min(most, int(above(tri, np.array([zero]))[0])) if limit > 0 else 0
    if most == 0:
        return np.empty(0), np.empty((width, 0))
    # the interval ends in the widest gap among those that follow the last component asked for
    ranks = np.arange(most, min(most + 8, width) + 1)
    values = np.append(eigenvalues_by_rank(tri, ranks, limit), [] if ranks[-1] < width else -limit / 4)
    gap = int(np.argmax(values[:-1] - values[1:]))
    low, high = (values[gap] + values[gap + 1]) / 2, eigenvalues_by_rank(tri, np.array([1]), limit)[0] * (1 + 1e-6) + zero
    inside = int(above(tri, np.array([low]))[0])
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(0.5j * np.pi * (1 + nodes))
    solved = [np.linalg.inv((centre + t) * np.eye(width) - matrix) for t in turns]
    size = min(width, inside + max(8, inside // 2))
    basis, best = np.random.default_rng(0).standard_normal((width, size)), np.inf
    while True:
        projected = sum(w * (t * (s @ basis)).real for w, t, s in zip(weights, turns, solved, strict=True)) / 2
        q, _ = np.linalg.qr(projected)
        ritz, turn = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ turn
        own = np.flatnonzero(ritz > low)[::-1]
        wrong = np.linalg.norm(matrix @ basis[:, own] - basis[:, own] * ritz[own], axis=0).max(initial=0)
        if len(own) == inside and wrong >= best / 2:  # rounding is all that is left
            break
        best = min(best, wrong) if len(own) == inside else np.inf
    found = basis[:, own[:most]]
    return ritz[own[:most]], found * np.where(found[np.abs(found).argmax(axis=0), np.arange(most)] < 0, -1, 1)


@dataclass
class Whitening:
    """What whitens a table: of ``n`` vectors the sums, the components over their deviations, and their shares of the variance."""

    n: int
    totals: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float

    def of(self, vectors: pa.Array) -> np.ndarray:
        return (steps_of(vectors) - (self.totals / self.n).astype(float)) @ self.scaled

    def deviations(self, vectors: pa.Array) -> list[Decimal]:
        """For each vector, the exact sum of squares of n times its entries less their sums."""
        rows = steps_of(vectors)
        size = int(np.abs(rows).max(initial=0))
        small = size * int(max(size * rows.shape[1], np.abs(self.totals).sum())) < 2**62
        rows, totals = (rows, self.totals.astype(np.int64)) if small else (rows.astype(object), self.totals)
        squares, products, rest = (rows * rows).sum(axis=1).tolist(), (rows @ totals).tolist(), int((self.totals * self.totals).sum())
        return [Decimal(self.n * self.n * s - 2 * self.n * p + rest) for s, p in zip(squares, products, strict=True)]


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """Fits on all vectors; None if there are none."""
    n, totals = sums(vectors)
    if not n:
        return None
    mean = (totals / n).astype(float)
    matrix = covariance(vectors, n, len(totals), lambda v: steps_of(v) - mean)
    values, components = leading_components(matrix, most)
    model = Whitening(n, totals, components / np.sqrt(values), values / max(np.trace(matrix), np.finfo(float).tiny), 0.0)
    if len(values):
        model.identity_error = float(np.abs(covariance(vectors, n, len(values), model.of) - np.eye(len(values))).max())
    return model


def whitened(embeddings: DataFrame, most: int = 32) -> DataFrame:
    """Whitens the ``embedding`` of each row, fitted on all of them.

    Entries are rounded down to whole steps of 1/64. Returns ``vec_id``, ``n`` (vectors fitted on),
    ``deviation`` (the exact sum of squares of n times an entry less its dimension's sum, in steps),
    ``whitened`` (up to ``most`` values, for the components by falling variance), ``explained`` (each
    component's share of the variance) and ``identity_error`` (how far the covariance of all whitened values
    is from the identity). Rows whose vector is null or empty, or holds a null or a value that isn't finite,
    are left out, and so are vectors of another length than most have (ties: the greater length). Components without variance are left out, so equal vectors
    get none. Repeated rows count each. Other columns are ignored; an empty table gives no rows.
    """
    spark, vectors = embeddings.sparkSession, usable(embeddings)
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("vector") == (length["length"] if length else 0))
    model = fit(vectors, most)
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = shared.value.of(batch.column("vector"))
                ends = pa.array(np.arange(0, values.size + 1, max(values.shape[1], 1), np.int32) if values.size else np.zeros(len(values) + 1, np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(shared.value.deviations(batch.column("vector")), pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(values.ravel()))], ["vec_id", "deviation", "whitened"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    rows = vectors.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*[F.lit(float(e)) for e in model.explained]) if model else F.array()
    return rows.select(
        "vec_id", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        explained.cast("array<double>").alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def run_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on up to 32 components, a row for each vector and component."""
    rows = whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    each = rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("i", "whitened"), "explained", "identity_error")
    return each.select("vec_id", (F.col("i") + 1).cast("int").alias("component"), "n", "deviation", "whitened", F.get("explained", F.col("i")).alias("explained"), "identity_error")
