"""Whitening of embeddings by their leading principal components.

Vectors are whole numbers (fixed point, see `fixed_point`), so their sums are
exact and don't depend on the order of rows. Every task adds up the products of
its centred vectors; what reaches the driver is one number for each pair of
dimensions, however many vectors there are. There the symmetric matrix becomes
tridiagonal by Householder reflections, counts of sign changes (Sturm) bisect
its leading eigenvalues, and inverse iteration finds their eigenvectors, made
orthogonal again within clusters of near-equal eigenvalues. The projection, as
many numbers as dimensions times components, goes to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = 4096  # vectors that a task holds as matrices at once
FLAT = 1e-10  # eigenvalues below this share of the largest are rounding errors
LARGEST = 1 << 40  # of a fixed-point number


def finite(vector: Column) -> Column:
    """Vectors that are not null and have no null, infinite or NaN entry."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def fixed_point(vector: Column, scale: int = 64, shift: int = 0) -> Column:
    """``floor(scale * x) + shift`` of every entry, as long. Numbers beyond
    2 ** 40 become that, so that sums can't overflow."""
    most = float(LARGEST)
    return F.transform(
        vector, lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), scale * x.cast("double")))) + F.lit(shift)
    )


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of a column named `v`, a few thousand rows at a time."""
    for batch in batches:
        column = batch.column("v")
        for at in range(0, len(column), ROWS):
            part = column.slice(at, ROWS)
            yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def vector_sums(vectors: DataFrame, vector: str = "vector") -> tuple[int, list[int]]:
    """(number of vectors, exact sum of each dimension)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, None
        for x in _matrices(batches):
            n += len(x)
            part = x.sum(axis=0).astype(object)  # Python's integers
            total = part if total is None else total + part
        if total is not None:
            sums = pa.array(total.tolist(), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total)), sums], ["i", "n", "s"])

    parts = vectors.select(F.col(vector).alias("v")).mapInArrow(add, "i int, n long, s decimal(38,0)")
    rows = parts.groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("i").collect()
    return (rows[0].n, [int(r.s) for r in rows]) if rows else (0, [])


def summed_products(vectors: DataFrame, vector: str, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``y.T @ y`` over all vectors, y being ``centred(x)`` with
    `size` columns. Each task sends one row for each pair of columns."""
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for x in _matrices(batches):
            y = centred(x)
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["ij", "p"])

    parts = vectors.select(F.col(vector).alias("v")).mapInArrow(multiply, "ij long, p double")
    found = parts.groupBy("ij").agg(F.sum("p").alias("p")).toPandas()
    out = np.zeros((size, size))
    at = found.ij.to_numpy(np.int64)
    out[upper[0][at], upper[1][at]] = out[upper[1][at], upper[0][at]] = found.p.to_numpy()
    return out


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, q) with ``q.T @ matrix @ q`` tridiagonal, by
    Householder reflections."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a symmetric tridiagonal matrix, falling.

    The number of negative pivots of T - x I is the number of eigenvalues below
    x, which bisects all k intervals at once.
    """
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    tiny = np.finfo(float).eps * max(1e-300, np.abs([low[0], high[0]]).max())
    squares, above = np.append(0, off**2), np.arange(k)
    while True:
        x = (low + high) / 2
        if ((x <= low) | (x >= high) | (high - low <= tiny / 4)).all():
            return x
        below, pivot = np.zeros(k, np.int64), np.ones(k)
        for d, s in zip(diagonal, squares, strict=True):
            pivot = d - x - s / pivot
            pivot = np.where(np.abs(pivot) < tiny * 1e-3, -tiny * 1e-3, pivot)
            below += pivot < 0
        over = n - below > above  # more eigenvalues lie above x than rank before this one
        low, high = np.where(over, x, low), np.where(over, high, x)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix for its eigenvalues,
    by inverse iteration. Vectors of eigenvalues that lie within a thousandth of
    the matrix's size are made orthogonal to each other in every step."""
    n = len(diagonal)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = max(np.abs(t).sum(axis=1).max(), 1e-300)
    start, out = np.random.default_rng(0), np.zeros((n, len(values)))
    for k, value in enumerate(values):
        near = out[:, :k][:, np.abs(values[:k] - value) < 1e-3 * size]
        shifted = t - (value + (k + 1) * np.finfo(float).eps * size) * np.eye(n)
        y = start.standard_normal(n)
        for _ in range(5):
            for _ in range(2):
                y -= near @ (near.T @ y)
            y /= np.linalg.norm(y)
            y = np.linalg.solve(shifted, y)
        for _ in range(2):
            y -= near @ (near.T @ y)
            y /= np.linalg.norm(y)
        out[:, k] = y
    return out


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns): the leading components, at
    most `most`. Directions in which nothing varies are left out."""
    most = min(most, len(covariance))
    if not most or not np.trace(covariance) > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    scale = np.abs(covariance).max()
    diagonal, off, q = tridiagonal(covariance / scale)
    values = leading_eigenvalues(diagonal, off, most)
    values = values[values > FLAT * values[0]]
    return values * scale, q @ eigenvectors(diagonal, off, values)


@dataclass
class Whitening:
    """What `fit_whitening` learned: sizes follow the dimension alone."""

    n: int
    sums: list[int]
    values: np.ndarray  # eigenvalues of the covariance, falling
    explained: np.ndarray  # each one's share of the trace
    vectors: np.ndarray  # components as columns

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x - mean``: whole numbers first, which is exact."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        part = np.array([s % self.n / self.n for s in self.sums])
        return (x - whole) - part

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.vectors / np.sqrt(self.values))

    def column(self, vector: Column | str) -> Column:
        """The whitened vector (array of double) of a column of vectors."""

        @F.arrow_udf("array<double>")
        def whiten(column: pa.Array) -> pa.Array:
            size, batch = len(self.values), pa.RecordBatch.from_arrays([column], ["v"])
            flat = [self.project(x).ravel() for x in _matrices(iter([batch]))] or [np.zeros(0)]
            return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * size, pa.int32()), pa.array(np.concatenate(flat)))

        return whiten(vector)


def one_length(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows whose vectors have the commonest length (of equally common ones
    the largest); others have no place in the same space."""
    sizes = vectors.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.filter(F.size(vector) == sizes["size"]) if sizes else vectors


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 32) -> Whitening:
    """Mean and leading components of a column of whole-number vectors of one
    length, without nulls. A repeated row counts each time. Without rows, or if
    all are equal, there are no components."""
    n, sums = vector_sums(vectors, vector)
    model = Whitening(n, sums, np.zeros(0), np.zeros(0), np.zeros((len(sums), 0)))
    if not n:
        return model
    covariance = summed_products(vectors, vector, len(sums), model.centred) / n
    model.values, model.vectors = principal_components(covariance, components)
    model.explained = model.values / max(np.trace(covariance), 1e-300)
    return model


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "vector") -> float:
    """How far the whitened vectors' covariance is from the identity: the
    largest absolute difference of an entry, measured over all vectors."""
    size = len(model.values)
    if not size:
        return 0.0
    return float(np.abs(summed_products(vectors, vector, size, model.project) / model.n - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding's coordinates on the 32 leading components, one row
    for each, with its squared distance from the mean (times n squared, exact;
    null if it doesn't fit a long)."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").filter(finite(F.col("embedding")))
    rows = one_length(rows.select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector")))
    model = fit_whitening(rows)
    error = identity_error(rows, model)
    sums = F.array(*[F.lit(s if abs(s) < 1 << 63 else None).cast("long") for s in model.sums]).cast("array<long>")
    gap = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    gap = F.transform(gap, lambda d: F.try_multiply(d, d))
    shares = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    # The distance once for each vector: beside the explode it would be computed for each component.
    whole = rows.select("vec_id", F.aggregate(gap, F.lit(0).cast("long"), F.try_add).alias("deviation"), model.column("vector").alias("w"))
    found = whole.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
    return found.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
