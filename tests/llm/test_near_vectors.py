"""Near-equal vectors against a comparison of all pairs, in tight, wide and chained groups, and on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from halyard.llm import near_vectors


def brute_force(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(links, component) of every vector."""
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= near_vectors.SIMILAR
    label = np.arange(len(unit))
    while True:
        new = np.where(near, label, len(unit)).min(axis=1)
        if (new == label).all():
            return near.sum(axis=1) - 1, label
        label = new


def around(chance, centre: np.ndarray, cosine: float, count: int) -> np.ndarray:
    """Vectors with the given cosine to ``centre``, which has length one."""
    side = chance.normal(size=(count, len(centre)))
    side -= (side @ centre)[:, None] * centre
    return cosine * centre + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side, axis=1, keepdims=True)


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "GROUP", 100)  # so that groups are compared in several blocks
    chance = np.random.default_rng(3)
    heads = np.linalg.qr(chance.normal(size=(32, 32)))[0]
    parts = [
        chance.normal(size=(600, 32)),
        around(chance, heads[0], 0.99, 500),  # a group far larger than a window
        around(chance, heads[1], 0.95, 400), heads[1:2],  # all link with the middle, only some with each other
        np.repeat(heads[2:3], 150, axis=0), around(chance, heads[2], 0.93, 3),
        np.array([np.cos(k / 4) * heads[3] + np.sin(k / 4) * heads[4] for k in range(12)]),  # a chain
    ]
    vectors = np.concatenate(parts).astype(np.float32)[chance.permutation(sum(map(len, parts)))]
    vectors[::3] *= 2
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    links, label = brute_force(vectors)
    got = {r.vec_id: r for r in near_vectors.near_vectors(df).collect()}
    assert len(got) == len(vectors)
    assert [got[n].component_id for n in range(len(vectors))] == label.tolist()
    assert [got[n].n_links for n in range(len(vectors))] == links.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_most_pairs_at_the_limit_are_found():
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[4000:4500] = [around(chance, v, 0.905, 1)[0] for v in vectors[:500]]
    passes = near_vectors.order_keys(vectors, 7)
    places = np.argsort(np.argsort(passes, axis=1, kind="stable"), axis=1)
    met = (np.abs(places[:, :500] - places[:, 4000:4500]) <= near_vectors.NEIGHBOURS).any(axis=0)
    assert met.mean() >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(7, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.1]), (5, None), (6, []), (8, [0.0, 0.0]), (9, [nan, 1.0]), (10, [inf, 1.0]), (11, [None, 1.0]),
            (12, [1.0]), (13, [1.0]), (14, [1.0, 0.0, 0.0]), (15, [1e300, 0.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("point", F.lit("x")).withColumn("component", F.lit("x"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    linked = {7: (3, 3, False), 3: (3, 3, True), 4: (3, 3, False), 15: (3, 3, False), 12: (1, 12, True), 13: (1, 12, False)}
    assert got == {i: linked.get(i, (0, i, True)) for i, _ in rows}
    assert near_vectors.near_vectors(df.limit(0)).count() == 0
