"""Find groups of near-equal vectors with sorted projection passes.

Vectors with a cosine of :data:`SIMILAR` or more are linked; vectors connected
through links form a component.

Passes.  Every pass hashes each vector several times: a hash is the random
direction that the vector leans to most, with its sign.  Sorted by their
concatenated hashes, near-equal vectors come to stand close together, and each
is compared with the next :data:`NEIGHBOURS` of its pass.  A pass misses more
pairs in longer tables, so the number of passes grows with the fifth root of
their length, which keeps the share of pairs found about the same (over 0.9 for
pairs right at the limit, nearly all closer ones).  The links of all passes are
united into components by repeated joins.

Counts.  A window sees only part of a large group, so links are then counted
within every component.  Vectors within half the limit's angle of the
component's mean direction all link with each other, which needs no comparison
whatever their number.  The others are compared with all members, block by
block; for a large component that is spread wide this grows with the square of
its size.

Exact copies are one point throughout.  A vector that is NULL, empty, zero, or
holds a NULL or non-finite component links with nothing, as does a row without
an id, and vectors of different lengths never link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.llm.common import saved, table
from halyard.llm.near_copies import components
from halyard.llm.nearest import usable

SIMILAR = 0.9
NEIGHBOURS = 64
HASHES, DIRECTIONS = 8, 32
BLOCK = 8192  # places of the order that one task compares at a time
GROUP = 2048  # members of a component that are compared with each other at a time
HALF_ANGLE = math.sqrt((1 + SIMILAR) / 2) + 1e-9  # cosine of half the limit's angle


def by_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their vectors as a matrix of length-one rows) for every length in a column of vectors."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        matrix = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that no square overflows
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def order_keys(vectors: np.ndarray, passes: int) -> np.ndarray:
    """One number per pass (row) and vector (column) whose digits are the vector's hashes."""
    chance = np.random.default_rng(11)
    keys = np.zeros((passes, len(vectors)), np.int64)
    for n in range(passes):
        for _ in range(HASHES):
            lean = vectors @ chance.normal(size=(vectors.shape[1], DIRECTIONS))
            most = np.abs(lean).argmax(axis=1)
            keys[n] = keys[n] * 2 * DIRECTIONS + 2 * most + (lean[np.arange(len(lean)), most] > 0)
    return keys


def _keys(passes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in by_length(batch.column(1)):
                points = np.tile(batch.column(0).to_numpy()[rows], passes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(points), pa.array(np.repeat(np.arange(passes, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(points), vectors.shape[1], np.int32)), pa.array(order_keys(vectors, passes).ravel()),
                ], names=["point", "turn", "size", "hashes"])

    return run


def linked_neighbours(points: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same points as all links between close neighbours of an order do."""
    left, right = [], []
    for step in range(1, min(NEIGHBOURS + 1, len(points))):
        near = np.einsum("ij,ij->i", vectors[:-step], vectors[step:]) >= SIMILAR
        found = np.flatnonzero(near & (points[:-step] != points[step:]))
        left.append(found)
        right.append(found + step)
    if not left:
        return points[:0], points[:0]
    i, j = np.concatenate(left), np.concatenate(right)
    least = np.arange(len(points))
    while True:  # every point takes the first place that its links lead to
        low = np.minimum(least[i], least[j])
        moved = least.copy()
        for end in (i, j):
            np.minimum.at(moved, least[end], low)
        moved = moved[moved]
        if (moved == least).all():
            break
        least = moved
    tied = np.flatnonzero(points[least] != points)
    return points[tied], points[least[tied]]


def _link_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    links = [linked_neighbours(block["point"].to_numpy()[rows], vectors) for rows, vectors in by_length(block["vector"])]
    a, b = (np.concatenate(side) for side in zip(*links))
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def found_links(points: DataFrame) -> DataFrame:
    """Links (a > b) that connect all ``points`` (point, vector) found to be near in some pass."""
    passes = max(4, math.ceil(points.count() ** 0.2))
    order = ["turn", "size", "hashes", "point"]
    ranked = saved(
        points.select("point", "vector").mapInArrow(_keys(passes), "point long, turn int, size int, hashes long")
        .repartitionByRange(*order).sortWithinPartitions(*order).select("point", F.monotonically_increasing_id().alias("at")), "near-vectors-order")
    # The number of a row holds its task and its place there; one row per task turns it into a place in the whole order.
    task = F.shiftright("at", 33)
    tasks = ranked.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
    before = tasks.select("task", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("before"))
    placed = ranked.withColumn("task", task).join(F.broadcast(before), "task").select(
        "point", (F.col("at") - F.shiftleft(F.col("task"), 33) + F.col("before")).alias("place"))
    block = F.floor(F.col("place") / BLOCK)
    # The first rows of a block are neighbours of the last ones of the block before it.
    blocks = F.when(F.col("place") % BLOCK < NEIGHBOURS, F.array(block, block - 1)).otherwise(F.array(block))
    return (
        placed.join(points.select("point", "vector"), "point").select(F.explode(blocks).alias("block"), "place", "point", "vector")
        .groupBy("block").applyInArrow(_link_block, "a long, b long").distinct()
    )


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the unit vectors of each component in a batch."""
    for batch in batches:
        for rows, vectors in by_length(batch.column(1)):
            names, at = np.unique(batch.column(0).to_numpy()[rows], return_inverse=True)
            total = np.zeros((len(names), vectors.shape[1]))
            np.add.at(total, at, vectors)
            ends = pa.array(np.arange(len(names) + 1) * vectors.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.ListArray.from_arrays(ends, pa.array(total.ravel()))], names=["component", "total"])


def _central(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds whether a vector lies within half the limit's angle of its component's mean direction."""
    for batch in batches:
        inner = np.zeros(len(batch), bool)
        both = zip(by_length(batch.column("vector")), by_length(batch.column("mean")))
        for (rows, vectors), (_, means) in both:
            inner[rows] = np.einsum("ij,ij->i", vectors, means) >= HALF_ANGLE
        yield batch.drop_columns(["mean"]).append_column("inner", pa.array(inner))


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the outer members of one block and all members of another."""
    for batch in batches:
        for row in range(len(batch)):
            outer, members = (batch.column(name)[row].values for name in ("outer", "members"))
            (_, left), (_, right) = (next(by_length(side.field("vector"))) for side in (outer, members))
            a, b = outer.field("point").to_numpy(), members.field("point").to_numpy()
            near = (left @ right.T >= SIMILAR) & (a[:, None] != b)
            inner = members.field("inner").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([a, b[inner]])),
                pa.array(np.concatenate([near @ members.field("copies").to_numpy(), outer.field("copies").to_numpy() @ near[:, inner]])),
            ], names=["point", "links"])


def count_links(members: DataFrame) -> DataFrame:
    """(point, component, n_links) of ``members`` (component, point, copies, vector); copies of a point count, itself does not."""
    mean = (
        members.select("component", "vector").mapInArrow(_sums, "component long, total array<double>")
        .select("component", F.posexplode("total").alias("k", "x")).groupBy("component", "k").agg(F.sum("x").alias("x"))
        .groupBy("component").agg(F.array_sort(F.collect_list(F.struct("k", "x"))).alias("all"))
        .select("component", F.col("all.x").alias("mean"))
    )
    judged = members.join(mean, "component").select("component", "point", "copies", "vector", "mean")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in judged.drop("mean").schema)
    judged = saved(judged.mapInArrow(_central, f"{kinds}, inner boolean"), "near-vectors-members")
    sizes = judged.groupBy("component").agg(
        F.count("*").alias("size"), F.count_if(~F.col("inner")).alias("apart"), F.sum(F.when(F.col("inner"), F.col("copies"))).alias("central"))
    spread = judged.join(sizes.where("apart > 0"), "component")

    def dealt(over: str):
        return F.pmod(F.xxhash64("point"), F.ceil(F.col(over) / GROUP))

    blocks = spread.groupBy("component", dealt("size").alias("block")).agg(F.collect_list(F.struct("point", "copies", "inner", "vector")).alias("members"))
    outer = (
        spread.where(~F.col("inner")).groupBy("component", "size", dealt("apart").alias("part"))
        .agg(F.collect_list(F.struct("point", "copies", "vector")).alias("outer"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / GROUP) - 1)))
    )
    compared = (
        outer.join(blocks, ["component", "block"]).select("outer", "members").mapInArrow(_count_links, "point long, links long")
        .groupBy("point").agg(F.sum("links").alias("links"))
    )
    alike = F.when(F.col("inner"), F.col("central")).otherwise(F.col("copies")) - 1
    return (
        judged.drop("vector").join(sizes, "component").join(compared, "point", "left")
        .select("point", "component", (alike + F.coalesce("links", F.lit(0))).alias("n_links"))
    )


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row (``key``, n_links, component_id, kept) per row of ``vectors``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the least id of the component and ``kept`` marks the row that has it.
    ``key`` holds whole numbers.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast(kind).alias("vector"))
    points = saved(
        rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
        .groupBy("vector").agg(F.min("id").cast("long").alias("point"), F.count("*").alias("copies")), "near-vectors-points")
    tied = saved(components(found_links(points)), "near-vectors-components")
    labels = tied.toDF("point", "component").union(tied.select("b", "b").distinct())
    alone = points.where("copies > 1").join(labels, "point", "left_anti")
    counted = count_links(points.join(labels, "point")).union(alone.select("point", "point", F.col("copies") - 1))
    grouped = points.select("point", "vector").join(counted, "point").drop("point")
    named = F.col("id").isNotNull()
    return rows.join(grouped, "vector", "left").select(
        F.col("id").alias(key), F.coalesce(F.when(named, F.col("n_links")), F.lit(0)).cast("long").alias("n_links"),
        F.when(named, F.coalesce("component", F.col("id").cast("long"))).alias("component_id"),
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector."""
    return near_vectors(table(spark, folder, "embeddings"))
