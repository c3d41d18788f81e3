"""Find groups of near-identical documents with DartMinHash signatures and banded joins.

Similarity is the weighted Jaccard similarity of two texts' five-word windows,
each weighing as often as it occurs; texts of :data:`SIMILAR` or more belong
together, and so do texts connected through others.

Signature.  Every window owns a region of the plane, as high as its weight.
Hashed darts land in it at rate one; they come in order of their rank, so a
text only draws the darts below the rank at which its windows have about
``SIZE * (ln SIZE + 2)`` of them, however long it is.  Each dart hits one of
``SIZE`` coordinates and the earliest per coordinate is kept.  Two texts agree
on a coordinate with a probability equal to their similarity.

Joins.  Texts with the same windows are one class from the start.  The others
meet where all ``ROWS`` coordinates of a band agree.  First every member of such
a bucket is compared with one other, the member that meets most texts in all its
buckets.  In a group of copies that is usually their original, so a group of any
size is tied together by a number of comparisons proportional to its size.

Buckets may still hold members of different groups, as when thousands of texts
follow one template but are less alike than the limit.  Comparing all of them
would grow with the square of the bucket.  Instead texts meet on what sets them
apart: two texts unlike the centre on their rarest windows, and one like the
centre with one unlike it on changes they share.  Both rules leave out only
pairs that can't be similar.

Links.  Signatures only choose the pairs worth a look; a link needs a similarity
of :data:`SIMILAR` between the windows of the two texts themselves.  Groups are
the connected components of the links, found by repeated joins.

Words are compared without regard to the case of ASCII letters.  A text of fewer than five words is one window.  A text
without words, NULL included, is a near copy of nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import saved, table

WINDOW = 5
SIMILAR = 0.8
SIZE, ROWS = 256, 8
DOUBT = 0.06  # over two standard errors of an estimate, so that few copies at the limit are missed
DARTS = SIZE * (np.log(SIZE) + 2)
APART = (1 - SIMILAR) / (1 + SIMILAR)  # of two similar texts' windows, counted together, at most so many are not shared
SLACK = 1e-6  # keeps bounds that are whole numbers from being missed by rounding
BLOCK_WORDS = 150_000
FACTORS = np.random.default_rng(10).integers(1 << 62, (1 << 63) - 1, ROWS, dtype=np.uint64) | np.uint64(1)


def mix(z: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def weighted_windows(texts: list[list[bytes]], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, window hash, occurrences) of the distinct windows of texts given as words."""
    sizes = np.array([max(len(words), WINDOW) if words else 0 for words in texts])
    flat = np.zeros(sizes.sum(), np.uint64)
    start = np.cumsum(sizes) - sizes
    for words, at in zip(texts, start.tolist()):
        flat[at:at + len(words)] = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    owner = np.repeat(np.arange(len(texts)), sizes)
    if not len(flat):
        return owner, flat, owner
    count = len(flat) - WINDOW + 1
    windows = mix(sum(flat[k:k + count] * FACTORS[k] for k in range(WINDOW)))
    inside = owner[:count] == owner[WINDOW - 1:]
    windows, owner = windows[inside], owner[:count][inside]
    order = np.lexsort((windows, owner))
    windows, owner = windows[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1])]))
    return owner[first], windows[first], np.diff(np.append(first, len(windows)))


def occurrences(windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A hash per occurrence of every window; the n-th one of a window has the same hash in all texts."""
    strip = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    return mix(np.repeat(windows, weights) + strip.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def signatures(owner: np.ndarray, windows: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart per coordinate, one row of ``SIZE`` 32-bit numbers per text."""
    limit = DARTS / np.maximum(np.bincount(owner, weights, texts), 1)
    # A region of weight w is w strips of height one, each with darts of its own.
    dart = occurrences(windows, weights)
    owner = np.repeat(owner, weights)
    rank = np.zeros(len(dart))
    best = np.full(texts * SIZE, np.inf)
    while len(dart):
        dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
        rank = rank - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
        near = rank <= limit[owner]
        dart, rank, owner = dart[near], rank[near], owner[near]
        np.minimum.at(best, owner * SIZE + (mix(dart) & np.uint64(SIZE - 1)).astype(np.int64), rank)
    return best.astype(np.float32).view(np.uint32).reshape(texts, SIZE)


def _blocks(column: pa.Array) -> Iterator[list[list[bytes]]]:
    block, words = [], 0
    for value in column:
        block.append((value.as_py() or b"").lower().split())
        words += len(block[-1])
        if words >= BLOCK_WORDS:
            yield block
            block, words = [], 0
    if block:
        yield block


def sketches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, same, bands, sketch) of every text with words.

    ``same`` is equal for texts with the same windows, ``bands`` holds a hash
    per band and ``sketch`` four bits per coordinate, the first bits of all coordinates first.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).where("id IS NOT NULL")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            start = 0
            for block in _blocks(batch.column(1)):
                owner, windows, weights = weighted_windows(block, hashes)
                found = signatures(owner, windows, weights, len(block))
                full = np.flatnonzero([bool(words) for words in block])
                edges = np.searchsorted(owner, np.arange(len(block) + 1))
                same = [blake2b(windows[a:b].tobytes() + weights[a:b].tobytes(), digest_size=16).digest()
                        for a, b in zip(edges[full], edges[full + 1])]
                wide = found[full].astype(np.uint64).reshape(-1, SIZE // ROWS, ROWS)
                bands = mix((wide * FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(SIZE // ROWS, dtype=np.uint64))
                bits = (found[full] * np.uint32(0x9E3779B1)) >> np.uint32(28)
                planes = np.concatenate([np.packbits((bits >> k & 1).astype(bool), axis=1) for k in range(4)], axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(block)).take(pa.array(full)),
                    pa.array(same, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * (SIZE // ROWS), pa.int32()),
                                             pa.array(bands.view(np.int64).ravel())),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1) * (SIZE // 16), pa.int32()),
                                             pa.array(planes.view(np.int64).ravel())),
                ], names=["id", "same", "bands", "sketch"])
                start += len(block)

    return source.mapInArrow(run, "id long, same binary, bands array<long>, sketch array<long>")


def text_windows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, windows): a hash per occurrence of every window of every text."""
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            start = 0
            for block in _blocks(batch.column(1)):
                owner, windows, weights = weighted_windows(block, hashes)
                edges = np.concatenate([[0], np.cumsum(np.bincount(owner, weights, len(block)))])
                lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(occurrences(windows, weights).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(block)), lists], names=["id", "windows"])
                start += len(block)

    return source.mapInArrow(run, "id long, windows array<long>")


def agreement(left: Column, right: Column) -> Column:
    """Estimated similarity of two texts from their sketches."""
    words = SIZE // 64
    differ = [reduce(Column.bitwiseOR, (left[k].bitwiseXOR(right[k]) for k in range(word, 4 * words, words))) for word in range(words)]
    equal = 1 - reduce(Column.__add__, map(F.bit_count, differ)) / SIZE
    return (equal - 1 / 16) / (15 / 16)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _alike(pairs: DataFrame, sketch: DataFrame) -> DataFrame:
    """The pairs (a, b) worth a look by their sketches."""
    return (
        pairs.join(sketch.select(F.col("id").alias("a"), F.col("sketch").alias("left")), "a")
        .join(sketch.select(F.col("id").alias("b"), F.col("sketch").alias("right")), "b")
        .where(agreement(F.col("left"), F.col("right")) >= SIMILAR - DOUBT).select("a", "b")
    )


def _with_centre(crowded: DataFrame) -> DataFrame:
    """``crowded`` with each bucket's ``centre``, the member that meets most texts in all its buckets."""
    met = crowded.groupBy("id").agg(F.sum("members").alias("met"))
    return crowded.join(crowded.join(met, "id").groupBy("band").agg(F.max(F.struct("met", "id"))["id"].alias("centre")), "band")


def _rarest(rows: DataFrame, text: list[str], keep: Column) -> DataFrame:
    """Each text's ``keep`` windows with the least ``holders``; ``rest`` counts a window and those after it."""
    order = Window.partitionBy(*text).orderBy("holders", "window")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).withColumn("rest", F.col("total") - F.col("place") + 1)


def _far_pairs(windows: DataFrame) -> DataFrame:
    """All pairs (a > b) of similar texts, and few others, among the given ones.

    Similar texts lack at most a fifth of each other's windows, so they share
    one of the rarest fifth and one more.  From the first that they share on,
    both must have enough windows left to be similar.
    """
    rows = windows.select("id", F.size("windows").alias("total"), F.explode("windows").alias("window"))
    held = rows.groupBy("window").agg(F.count("*").alias("holders"))
    rare = _rarest(rows.join(held, "window"), ["id"], F.floor(F.col("total") * (1 - SIMILAR) + SLACK) + 1).where("holders > 1")
    left, right = (rare.select("window", F.col("id").alias(n), F.col("total").alias(f"total_{n}"), F.col("rest").alias(f"rest_{n}")) for n in "ab")
    shared = (F.col("total_a") + F.col("total_b")) * SIMILAR / (1 + SIMILAR) - SLACK
    return left.join(right, "window").where((F.col("a") > F.col("b")) & (F.least("rest_a", "rest_b") >= shared)).select("a", "b").distinct()


def _near_far_pairs(changes: DataFrame) -> DataFrame:
    """All pairs (a > b) of similar texts, and few others, of which one resembles their centre and the other doesn't.

    ``changed`` holds the windows that a text has added to its centre or removed from it.
    Two texts differ by the changes that they don't share, and similar texts by at
    most a ninth of their windows, counted together.  The centre itself differs more from the far
    text, so the pair shares over half of the near text's changes, adjusted for its
    length, and one of the other half and one more, of which the rarest are taken.
    """
    rows = changes.select("centre", "id", "near", "size", "central", F.size("changed").alias("total"), F.explode("changed").alias("window"))
    far = rows.where("NOT near").select("centre", "window", F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("total").alias("total_a"))
    held = far.groupBy("centre", "window").agg(F.count("*").alias("holders"))
    near = rows.where("near").join(held, ["centre", "window"], "left").fillna(0, ["holders"])
    needed = F.floor((F.col("total") + (F.col("central") - F.col("size")) * APART) / 2 - SLACK) + 1
    rare = _rarest(near, ["centre", "id"], F.col("total") - needed + 1).where("holders > 0")
    shared = (F.col("total_a") + F.col("total") - (F.col("size_a") + F.col("size")) * APART) / 2 - SLACK
    return _ordered(rare.withColumnRenamed("id", "b").join(far, ["centre", "window"]).where(F.col("rest") >= shared))


def _remaining_pairs(crowded: DataFrame, sketch: DataFrame, links: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs (a > b) worth a look that share a bucket but are not yet connected by ``links``."""
    # The two members of the smallest buckets have met by now.
    labelled = (
        crowded.where("members > 2").join(components(links).toDF("id", "least"), "id", "left").withColumn("least", F.coalesce("least", "id"))
    )
    mixed = labelled.groupBy("band").agg(F.min("least").alias("low"), F.max("least").alias("high")).where("low < high")
    met = saved(labelled.join(mixed, "band", "left_semi").where("id != centre").select("id", "centre").distinct(), "near-copies-mixed")
    windows = _windows_of(met.select(F.explode(F.array("id", "centre")).alias("id")), docs, key, text)
    own, theirs = F.size("windows"), F.size("central")
    changes = saved(
        met.join(windows, "id").join(windows.toDF("centre", "central"), "centre")
        .withColumn("added", F.array_except("windows", "central")).withColumn("removed", F.array_except("central", "windows"))
        .select("id", "centre", F.concat("added", "removed").alias("changed"),
                own.alias("size"), theirs.alias("central"),
                ((own - F.size("added")) / (theirs + F.size("added")) >= SIMILAR).alias("near")), "near-copies-changes")
    far = windows.join(changes.where("NOT near").select("id").distinct(), "id", "left_semi")
    direct = _ordered(changes.where("near").select(F.col("id").alias("a"), F.col("centre").alias("b"))).join(links, ["a", "b"], "left_anti")
    return _alike(_far_pairs(far).union(_near_far_pairs(changes)).distinct(), sketch).union(direct).distinct()


def _windows_of(ids: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, windows) of the texts with the given ids."""
    chosen = docs.select(F.col(key).alias("__id"), text).join(ids.select(F.col("id").alias("__id")).distinct(), "__id", "left_semi")
    return saved(text_windows(chosen, "__id", text).dropDuplicates(["id"]), "near-copies-windows")


def _links(pairs: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs whose texts have a similarity of at least :data:`SIMILAR`."""
    pairs = saved(pairs, "near-copies-pairs")
    windows = _windows_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, key, text)
    both = (
        pairs.join(windows.toDF("a", "left"), "a").join(windows.toDF("b", "right"), "b")
        .withColumn("shared", F.size(F.array_intersect("left", "right")))
    )
    return both.where(F.col("shared") / (F.size("left") + F.size("right") - F.col("shared")) >= SIMILAR).select("a", "b").distinct()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One step towards stars: ties neighbours (the larger or the smaller ones) to the least of them."""
    ends: Column = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    around = edges.select(F.explode(ends).alias("e")).select("e.*") if larger else edges.toDF("u", "v")
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    tied = around.join(least, "u")
    moved = tied.where("v > u").select(F.col("v").alias("a"), F.col("least").alias("b")) if larger else (
        tied.select(F.col("v").alias("a"), F.col("least").alias("b"))
        .union(least.select(F.col("u").alias("a"), F.col("least").alias("b"))))
    return moved.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(a, b): each node a of a connected component but the least, with the least node b.

    ``edges`` are pairs (a, b) with a > b.  The number of steps grows with the
    logarithm of a component's size.
    """
    edges, previous = saved(edges, "near-copies-components"), None
    while not edges.isEmpty():
        edges = saved(_star(_star(edges, True), False), "near-copies-components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        previous = state
    return edges


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, ``group_id``) per row of ``docs``; ``group_id`` is the group's least id.

    ``key`` holds whole numbers.  A row without one belongs to no group.
    """
    all_sketches = saved(sketches(docs, key, text), "near-copies-sketches")
    same = all_sketches.groupBy("same").agg(F.min("id").alias("first"))
    one_each = all_sketches.join(same.select(F.col("first").alias("id")), "id", "left_semi")
    bucketed = one_each.select("id", F.explode("bands").alias("band"))
    crowded = saved(bucketed.join(bucketed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band"), "near-copies-crowded")
    crowded = saved(_with_centre(crowded), "near-copies-buckets")
    central = _ordered(crowded.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")))
    links = saved(_links(_alike(central, one_each), docs, key, text), "near-copies-links")
    more = _links(_remaining_pairs(crowded, one_each, links, docs, key, text), docs, key, text)
    groups = components(links.union(more))
    of_class = same.join(groups.toDF("first", "least"), "first", "left").select("same", F.coalesce("least", "first").alias("group_id"))
    members = all_sketches.select("id", "same").join(of_class, "same").groupBy("id").agg(F.min("group_id").alias("group_id"))
    return (
        docs.select(F.col(key)).join(members.withColumnRenamed("id", "__id"), F.col(key) == F.col("__id"), "left")
        .select(key, F.coalesce("group_id", F.col(key).cast("long")).alias("group_id"))
    )


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the least id of each group, all columns unchanged; rows without an id stay."""
    others = near_copies(docs, key, text).where(F.col(key) != F.col("group_id")).select(F.col(key)).distinct()
    return docs.join(others, key, "left_anti")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copies(table(spark, folder, "documents"))
