"""Approximate nearest neighbours by inner product, over robust-pruned graphs.

Equal vectors are one point of the index, known by their smallest ids.  Points
are dealt to shards of bounded size by a hash.  In each shard a directed graph
is built: every point is searched for greedily, and the points met on the way
are its possible neighbours.  Relaxed pruning keeps a neighbour only if none
that is already kept is much closer to it than the point itself, so edges lead
in different directions and some of them far.  A second pass relaxes more.

Shards are searched in groups.  A task loads the shards of a group once, and
all queries stream past them; no side of that meeting is ever sent to all tasks
at once.  Every shard is searched by beam search from its centre, and the scores
of the points found are computed exactly from the original vectors.

The graph works on distances: one more coordinate gives all points of a shard
the same length, which turns the largest inner product into the least distance.
Vectors that are NULL, empty, zero, or hold a NULL or non-finite component take
no part, nor do rows without an id.  Only vectors of the same length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.common import saved, table

SHARD_POINTS = 8192
GROUPS = 32  # so many groups of shards, or more if a group would hold over GROUP_SHARDS
GROUP_SHARDS = 16
BLOCK_QUERIES = 2048
DEGREE = 32
BEAM = 96
WIDTH = 4  # points whose neighbours a search step looks at
RELAXED = (1.0, 1.2)  # pruning factors of the two passes
STARTS = 8


class Graph:
    """Directed neighbour graph over the rows of ``points``; ``links`` is padded with -1."""

    def __init__(self, points: np.ndarray, links: np.ndarray | None = None):
        square = (points.astype(np.float64) ** 2).sum(axis=1)
        level = np.sqrt(np.maximum(square.max() - square, 0))
        scale = np.sqrt(square.max())
        self.at = (np.column_stack([points, level]) / scale).astype(np.float32)
        size = len(points)
        centre = int(((self.at - self.at.mean(axis=0)) ** 2).sum(axis=1).argmin())
        # Few points are all starts, so that a search can find every one of them.
        self.starts = np.unique(np.append(np.linspace(0, size - 1, size if size <= BEAM else STARTS).astype(int), centre))[:BEAM]
        self.links = self._build() if links is None else links

    def _distances(self, targets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distance of each target (row) to its own points ``ids``; infinite for id -1."""
        found = 2 - 2 * np.einsum("bd,bkd->bk", targets, self.at[ids])
        return np.where(ids < 0, np.inf, found)

    def search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The BEAM nearest points found for each target, nearest first, padded with -1."""
        rows = len(targets)
        ids = np.full((rows, BEAM), -1)
        ids[:, :len(self.starts)] = self.starts
        near = self._distances(targets, ids)
        seen = ids < 0
        while True:
            waiting = np.where(seen, np.inf, near)
            active = np.flatnonzero(np.isfinite(waiting.min(axis=1)))
            if not len(active):
                break
            chosen = np.argpartition(waiting[active], WIDTH, axis=1)[:, :WIDTH]
            line = active[:, None]
            usable = np.isfinite(waiting[line, chosen])
            seen[line, chosen] = True
            new = np.where(usable[:, :, None], self.links[ids[line, chosen]], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            old = np.sort(ids[active], axis=1) + np.arange(len(active))[:, None] * (len(self.at) + 1)
            wanted = new + np.arange(len(active))[:, None] * (len(self.at) + 1)
            place = np.minimum(np.searchsorted(old.ravel(), wanted.ravel()), old.size - 1)
            new[(old.ravel()[place] == wanted.ravel()).reshape(new.shape)] = -1
            every = np.concatenate([ids[active], new], axis=1)
            far = np.concatenate([near[active], self._distances(targets[active], new)], axis=1)
            done = np.concatenate([seen[active], new < 0], axis=1)
            best = np.argsort(far, axis=1, kind="stable")[:, :BEAM]
            ids[active], near[active], seen[active] = (np.take_along_axis(x, best, 1) for x in (every, far, done))
        return ids, near

    def _prune(self, owners: np.ndarray, ids: np.ndarray, relaxed: float) -> np.ndarray:
        """At most DEGREE diverse neighbours for each owner from its candidates ``ids``."""
        ids = np.where(ids == owners[:, None], -1, ids)
        far = self._distances(self.at[owners], ids)
        kept = np.full((len(owners), DEGREE), -1)
        places = self.at[ids]
        row = np.arange(len(owners))
        for k in range(DEGREE):
            best = far.argmin(axis=1)
            open_ = np.isfinite(far[row, best])
            if not open_.any():
                break
            kept[:, k] = np.where(open_, ids[row, best], -1)
            between = 2 - 2 * np.einsum("bd,bkd->bk", places[row, best], places)
            far[relaxed**2 * between <= far] = np.inf
            far[row, best] = np.inf
        return kept

    def _build(self) -> np.ndarray:
        size = len(self.at)
        chance = np.random.default_rng(2)
        self.links = chance.integers(0, size, (size, DEGREE))
        for relaxed in RELAXED:
            for part in np.array_split(chance.permutation(size), -(-size // 1024)):
                met, _ = self.search(self.at[part])
                self.links[part] = self._prune(part, np.concatenate([met, self.links[part]], axis=1), relaxed)
                self._link_back(part, relaxed)
        return self.links

    def _link_back(self, part: np.ndarray, relaxed: float) -> None:
        """Add the edges of ``part`` in the other direction; nodes with too many are pruned again."""
        source, target = np.repeat(part, DEGREE), self.links[part].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((((self.at[source] - self.at[target]) ** 2).sum(axis=1), target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(nodes), 2 * DEGREE), -1)  # the nearest ones
        rank = np.arange(len(target)) - np.repeat(first, count)
        near = rank < 2 * DEGREE
        incoming[np.repeat(np.arange(len(nodes)), count)[near], rank[near]] = source[near]
        every = np.concatenate([self.links[nodes], incoming], axis=1)
        every.sort(axis=1)
        every[:, 1:][every[:, 1:] == every[:, :-1]] = -1
        self.links[nodes] = self._prune(nodes, every, relaxed)


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("point")
    vectors = np.array(rows["vector"].tolist(), np.float32)
    links = Graph(vectors).links.astype(np.int32)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "size": [vectors.shape[1]], "points": [rows["point"].to_numpy(np.int64).tobytes()],
                         "vectors": [vectors.tobytes()], "links": [links.tobytes()]})


def _load_shard(row: dict) -> tuple[np.ndarray, np.ndarray, Graph]:
    points = np.frombuffer(row["points"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(points), -1)
    return points, vectors, Graph(vectors, np.frombuffer(row["links"], np.int32).reshape(len(points), -1))


def _search_shards(shards: list[tuple[np.ndarray, np.ndarray, Graph]], queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """The ``count`` best (query, point, score) found in all ``shards`` for each of the queries."""
    asked = np.array(queries.column("vector").to_pylist(), np.float32)
    length = np.linalg.norm(asked.astype(np.float64), axis=1, keepdims=True)
    targets = np.column_stack([asked / length, np.zeros(len(asked))]).astype(np.float32)
    scores, found = [], []
    for points, vectors, graph in shards:
        ids, _ = graph.search(targets)
        score = np.einsum("bd,bkd->bk", asked.astype(np.float64), vectors[ids].astype(np.float64))
        score[ids < 0] = -np.inf
        best = np.argsort(-score, axis=1, kind="stable")[:, :count]
        scores.append(np.take_along_axis(score, best, 1))
        found.append(points[np.take_along_axis(ids, best, 1)])
    score, point = np.concatenate(scores, axis=1), np.concatenate(found, axis=1)
    best = np.lexsort((point, -score), axis=1)[:, :count]
    score, point = np.take_along_axis(score, best, 1), np.take_along_axis(point, best, 1)
    real = np.isfinite(score)
    query = np.broadcast_to(queries.column("point").to_numpy()[:, None], score.shape)
    return pa.RecordBatch.from_arrays([pa.array(query[real]), pa.array(point[real]), pa.array(score[real])], names=["query", "point", "score"])


def _search_groups(count: int):
    """Searches rows in which each group's shards stand before the queries put to them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, shards = None, []
        for batch in batches:
            for at in pc.unique(batch.column("group")).to_pylist():
                if at != group:
                    group, shards = at, []
                rows = batch.filter(pc.equal(batch.column("group"), at))
                shards += map(_load_shard, rows.filter(pc.is_valid(rows.column("links"))).to_pylist())
                queries = rows.filter(pc.is_null(rows.column("links")))
                for start in range(0, queries.num_rows if shards else 0, BLOCK_QUERIES):
                    yield _search_shards(shards, queries.slice(start, BLOCK_QUERIES), count)

    return run


def nearest(vectors: DataFrame, asked: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` rows found nearest to each row where ``asked`` holds, itself left out.

    Returns query_id, rank (from 1), ``key`` and score (inner product in double
    precision), nearest first, ties by the smaller id.
    """
    valid = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"), asked.alias("asked")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    # One result of a query can be the query itself, so one more id of each point is enough.
    few = Window.partitionBy("vector").orderBy("id")
    points = saved(
        valid.select("id", "vector").withColumn("n", F.row_number().over(few)).where(F.col("n") <= count + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
        .select(F.col("ids")[0].alias("point"), "ids", "vector"), "nearest-points")
    shards = max(1, -(-points.count() // SHARD_POINTS))
    index = saved(
        points.select((F.size("vector") * F.lit(shards) + F.pmod(F.xxhash64("point"), F.lit(shards))).alias("shard"), "point", "vector")
        .groupBy("shard").applyInPandas(_index_shard, "shard long, size int, points binary, vectors binary, links binary"), "nearest-index")
    queries = saved(valid.where("asked").select(F.col("id").alias("query_id"), "vector")
                    .join(points.select("point", "vector"), "vector"), "nearest-queries")
    searched = queries.select("point", "vector").distinct()
    groups = max(min(shards, GROUPS), -(-shards // GROUP_SHARDS))
    first = F.size("vector") * groups
    met = (
        index.select((F.col("size") * groups + F.pmod("shard", F.lit(shards)) % groups).alias("group"), "points", "vectors", "links")
        .unionByName(searched.select(F.explode(F.sequence(first, first + groups - 1)).alias("group"), "point", "vector"), allowMissingColumns=True)
        .repartition(4 * groups, "group").sortWithinPartitions("group", F.col("links").isNull())
        .mapInArrow(_search_groups(count + 1), "query long, point long, score double")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    top = met.withColumn("n", F.row_number().over(order)).where(F.col("n") <= count + 1).drop("n")
    by_id = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    lists = (
        top.join(points.select("point", "ids"), "point").select("query", "score", F.explode("ids").alias("id"))
        .withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= count + 1)
        .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, count)
    return (
        queries.select("query_id", F.col("point").alias("query")).join(lists, "query")
        .select("query_id", F.posexplode(others).alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.id").alias(key), "hit.score")
    )


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
