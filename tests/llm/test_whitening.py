"""Whitening against a plain double-precision version, the eigenvector correction on clustered values, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halyard.llm import whitening


def test_whitened_vectors_equal_a_plain_version(spark):
    chance = np.random.default_rng(5)
    vectors = (chance.normal(size=(900, 20)) * np.linspace(0.1, 3, 20) + 2).astype(np.float32)
    vectors[300:600] = vectors[300]  # copies, which count once
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    grid = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fitted = np.unique(grid, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (grid - total / n) @ axes / np.sqrt(values)
    got = whitening.whiten(df).toPandas().sort_values(["vec_id", "component"])
    assert got["component"].tolist() == list(range(1, 17)) * 900
    assert got["vec_id"].tolist() == np.repeat(np.arange(900), 16).tolist() and set(got["n"]) == {n}
    found = got["whitened"].to_numpy().reshape(900, 16)
    signs = np.sign((found * expected[:, :16]).sum(axis=0))
    assert np.abs(found * signs - expected[:, :16]).max() < 1e-9
    assert got["deviation"].to_numpy()[::16].tolist() == ((n * grid - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(got["explained"][:16], values[:16] / values.sum(), rtol=1e-12) and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 0], [1, 1 + 1e-9, 1 + 2e-9, 0.5, 0.5 + 1e-12, 0.2], [0, 0, 0, 0, 0, 0], [1e9, 1, 1, 1e-3, 1e-3, 0]])
def test_axes_of_clustered_values_are_right_to_double_precision(values):
    turn = np.linalg.qr(np.random.default_rng(6).normal(size=(6, 6)))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.principal_axes(matrix)
    size = max(values) or 1
    assert np.abs(axes.T @ axes - np.eye(6)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * size
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * size


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (2, [2.0, 4.0]), (None, [3.0, 6.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("x", F.lit("x")).withColumn("n", F.lit("x"))
    got = whitening.whiten(df).orderBy("vec_id", "component").collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 1), (2, 2), (2, 2)]
    # All points lie on one line, so the second axis has no variance.
    assert all((r.whitened is None) == (r.component == 2) and r.n == 3 for r in got)
    assert sorted({round(abs(r.whitened), 6) for r in got if r.component == 1}) == [0.0, 1.224745]
    same = whitening.whiten(df.where("vec_id = 2")).collect()
    assert len(same) == 4 and all(r.whitened is None and r.deviation == 0 for r in same)
    assert whitening.whiten(df.limit(0)).count() == 0 and whitening.whiten(df.where("vec_id IN (4, 5, 6)")).count() == 0
