"""Whiten vectors: project them on the principal axes and give every axis unit variance.

Entries are first put on a grid of whole numbers (:data:`STEPS` a unit), so that
sums over any number of rows are exact and do not depend on their order.  The
axes are fitted to every distinct vector once, so copies have no weight.

Covariance.  Every task centres its rows by the rounded mean and multiplies them
into one small matrix; the matrices are added by a grouped sum.

Axes.  Eigenvectors computed in single precision are corrected by the iteration
of Ogita and Aishima, which needs only matrix products in a higher precision and
squares the error in each step: first in double, then in extended precision.
Eigenvalues that lie too close together for it are a cluster; their vectors are
separated by solving the small problem inside the cluster.

A vector that is NULL or holds a NULL or non-finite entry is left out.  Vectors
of another length than the most frequent one (of several, the longest) are left
out too.  An axis without variance is returned with ``whitened`` NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import saved, table

STEPS, ORIGIN = 64, 1_000_000
COMPONENTS = 16
NOTHING = 1e-12  # share of the largest eigenvalue below which an axis has no variance


def on_grid(vector: Column) -> Column:
    """Whole numbers ``floor(STEPS * entry) + ORIGIN``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed_products(rows: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the product of each prepared row with itself, a small square matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                ready = prepare(_matrix(batch.column(0)))
                total = ready.T @ ready + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["line", "products"])

    lines = (
        rows.mapInArrow(multiply, "line int, products array<double>")
        .select("line", F.posexplode("products").alias("k", "x")).groupBy("line", "k").agg(F.sum("x").alias("x"))
        .groupBy("line").agg(F.array_sort(F.collect_list(F.struct("k", "x"))).alias("all")).orderBy("line")
    )
    return np.array([line.x for line in lines.select(F.col("all.x").alias("x")).collect()])


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Runs of two or more ascending ``values`` with gaps of at most ``width``."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > width) + 1
    return [part for part in np.split(order, cuts) if len(part) > 1]


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues, eigenvectors (columns) corrected once in the precision of ``matrix``, and the largest correction."""
    vectors = vectors.astype(matrix.dtype)

    def measured() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lacking = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
        turned = vectors.T @ (matrix @ vectors)
        turned = (turned + turned.T) / 2  # rounding would otherwise cost orthogonality where values are close
        return lacking, turned, np.diag(turned) / (1 - np.diag(lacking))

    lacking, turned, values = measured()
    # How far the values may be off, rounding included; closer ones cannot be told apart by the correction.
    largest = np.abs(values).max()
    doubt = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + largest * np.linalg.norm(lacking.astype(float)))
    doubt = max(doubt, 1e9 * np.finfo(matrix.dtype).eps * largest)
    group = np.arange(len(values))
    for part in _clusters(values, doubt):
        inside = np.ix_(part, part)
        small = turned[inside] - values[part].mean() * (np.eye(len(part)) - lacking[inside])
        vectors[:, part] = vectors[:, part] @ np.linalg.eigh((small / (np.abs(small).max() or 1)).astype(float))[1]
        group[part] = part[0]
    lacking, turned, values = measured()
    gap = values[None, :] - values[:, None]
    off = turned + values[None, :] * lacking
    # In a cluster the small problem has found the directions; only clear remainders are corrected, the rest made orthogonal.
    clear = np.where(group[:, None] == group[None, :], np.abs(off) < 1e-8 * np.abs(gap), gap != 0)
    clear &= clear.T
    np.fill_diagonal(clear, False)
    correction = np.where(clear, off / np.where(clear, gap, 1), lacking / 2)
    return values, vectors + vectors @ correction, float(np.abs(correction).max())


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) to double precision."""
    scale = np.abs(covariance).max() or 1.0
    vectors = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    for kind in (np.float64, np.longdouble):
        for _ in range(10):
            values, vectors, changed = refined((covariance / scale).astype(kind), vectors)
            if changed < 1e-9:  # the error left is the square of that
                break
    order = np.argsort(-values, kind="stable")
    return np.maximum(values[order] * scale, 0).astype(float), vectors[:, order].astype(float)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per remaining row of ``vectors`` and principal axis, at most ``components`` of them.

    Returns ``key``, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance of n times the row from the column
    sums, exact while it fits 64 bits), whitened, explained (the axis's share of
    the variance) and identity_error (largest deviation of the whitened
    vectors' covariance from the identity).
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & finite).select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x"))
    schema = T.StructType([
        T.StructField(key, rows.schema["key"].dataType), *(T.StructField(name, T.LongType()) for name in ("n", "deviation")),
        T.StructField("component", T.IntegerType()), *(T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error"))])
    columns = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not lengths or not lengths["size"]:
        return vectors.sparkSession.createDataFrame([], schema).select(columns)
    rows = rows.where(F.size("x") == lengths["size"])
    fitted = saved(rows.select("x").distinct(), "whitening-vectors")
    sums = fitted.select(F.posexplode("x").alias("k", "x")).groupBy("k").agg(F.count("*").alias("n"), F.sum("x").alias("x")).orderBy("k").collect()
    n, total = sums[0].n, np.array([s.x for s in sums])
    middle = (total + n // 2) // n
    rest = (total - n * middle) / n  # at most one half
    covariance = summed_products(fitted, lambda x: (x - middle).astype(float)) / n - np.outer(rest, rest)
    values, axes = principal_axes(covariance)
    values, axes = values[:components], axes[:, :components]
    varied = values > NOTHING * max(values[0], 1e-300)
    scaled = axes[:, varied] / np.sqrt(values[varied])

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - middle) - rest) @ scaled

    error = float(np.abs(summed_products(fitted, project) / n - np.eye(varied.sum())).max()) if varied.any() else None
    explained = values / max(np.trace(covariance), 1e-300)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            found = np.full((len(x), len(values)), np.nan)
            found[:, varied] = project(x)
            size = found.size
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), len(values)))), pa.array(np.full(size, n)),
                pa.array(np.repeat(((n * x - total) ** 2).sum(axis=1), len(values))),
                pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))), pa.array(found.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x))), pa.array([error] * size, pa.float64()),
            ], names=schema.names)

    return rows.mapInArrow(place, schema).select(columns)


def whitened_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the first principal axes of the table."""
    return whiten(table(spark, folder, "embeddings"))
