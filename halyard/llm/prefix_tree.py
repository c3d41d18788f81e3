"""Tree of the turns that conversations share from their start.

Every distinct sequence of first turns is a node, from the root, which has no
turn, to whole conversations.  Training or serving can compute a shared prefix
once instead of once per conversation; the nodes tell how much that saves.

Method.  Conversations are sorted by their turns, so those with a common prefix
stand side by side and neighbours share as much as any two of them.  The shared
lengths are edges between neighbours.  Taken from the longest to the shortest,
each edge joins two components and creates the node where they branch
(union-find).

Every task does this for blocks of its sorted range.  Nodes on the way to a
block's first or last conversation may go on in the next block.  They are
contracted to the few that carry something, sorted again and merged in the same
way, until one block holds the rest, which shrinks by a large factor each time.

Turns are known by 128-bit hashes of role and text.  A conversation's turns are
gathered into one row of 16 bytes and a length each; rows with the same turn
number are taken in the order of their hashes.  NULL roles and texts count as
empty, NULL turns come first, and rows without an id are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import blake2b, sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.llm.common import saved

BLOCK = 2000  # conversations or contracted nodes that are merged at a time
KEY = 16  # bytes of a turn's hash
NOBODY = sha256(b"").hexdigest()

CARRIED = "path binary, sizes array<long>, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODES = f"{CARRIED}, depth long, parent_conv_id long, parent binary, node binary"


def sequences(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): the hashes and text lengths of every conversation's turns in order."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turn = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    found = (
        turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct("turn", turn.alias("hash"), F.octet_length(text).cast("long").alias("size")).alias("t"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select("conv_id", F.unhex(F.array_join("t.hash", "")).alias("path"), F.col("t.size").alias("sizes"))
    )
    if others is None:
        return found
    empty = others.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(found, "conv_id", "left_anti")
    return found.union(empty.select("conv_id", F.lit(b""), F.array().cast("array<long>")))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of the ids of each path's conversations, which arrive in order and are never held together."""
    path, digest = None, None
    for batch in batches:
        done = []
        for new, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if new == path:
                digest.update(b",%d" % conv)
            else:
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest = new, sha256(b"%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["same", "ends"])
    if digest:
        yield pa.RecordBatch.from_pydict({"same": pa.array([path], pa.binary()), "ends": [digest.hexdigest()]})


def common_turns(a: bytes, b: bytes) -> int:
    """Number of leading turns that two paths share."""
    low, high = 0, min(len(a), len(b)) // KEY
    step = 1
    while low < high:  # look further in growing steps, then halve
        at = min(low + step, high)
        if a[low * KEY:at * KEY] == b[low * KEY:at * KEY]:
            low, step = at, step * 2
        elif at == low + 1:
            break
        else:
            high, step = at - 1, 1
    return low


class Forest:
    """Nodes of one sorted block; the lists hold a value per node, the first ones those of the block's rows."""

    def __init__(self, rows: dict[str, list]):
        self.paths, self.sizes = rows["path"], rows["sizes"]
        self.conv, self.convs, self.children, self.leaves, self.saved, self.ends = (
            list(rows[name]) for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
        self.depth = [len(path) // KEY for path in self.paths]
        self.below = list(range(len(self.paths)))  # a row that each node is a prefix of
        self.parent: list[int | None] = [None] * len(self.paths)
        self.same = list(range(len(self.paths)))  # nodes that turned out to be the same point to one of them
        self._join_neighbours()

    def _find(self, links: list[int], at: int) -> int:
        while links[at] != at:
            links[at] = at = links[links[at]]
        return at

    def _above(self, node: int) -> int | None:
        parent = self.parent[node]
        return None if parent is None else self._find(self.same, parent)

    def _branch(self, depth: int, *parts: int) -> int:
        node = len(self.depth)
        for values, value in ((self.conv, self.conv[parts[0]]), (self.convs, 0), (self.children, 0), (self.leaves, 0), (self.saved, 0),
                              (self.ends, None), (self.depth, depth), (self.below, self.below[parts[0]]), (self.parent, None), (self.same, node)):
            values.append(value)
        for part in parts:
            self.parent[part] = node
        return node

    def _add(self, to: int, node: int) -> None:
        self.conv[to] = min(self.conv[to], self.conv[node])
        self.convs[to] += self.convs[node]
        self.leaves[to] += self.leaves[node]

    def _join_neighbours(self) -> None:
        shared = [common_turns(a, b) for a, b in zip(self.paths, self.paths[1:])]
        group, top = list(range(len(self.paths))), list(range(len(self.paths)))
        for edge in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
            left, right = self._find(group, edge), self._find(group, edge + 1)
            a, b = sorted((top[left], top[right]), key=self.depth.__getitem__)
            if self.depth[a] > shared[edge]:
                a = self._branch(shared[edge], a, b)
            elif self.depth[b] > shared[edge]:
                self.parent[b] = a
            else:
                self._add(a, b)
                self.children[a] += self.children[b]
                self.saved[a] += self.saved[b]
                self.ends[a] = self.ends[a] or self.ends[b]
                self.same[b] = a
            group[right] = left
            top[left] = a
        if self.depth[top[self._find(group, 0)]]:
            self._branch(0, top[self._find(group, 0)])

    def rows(self, last: bool, named: bool) -> Iterator[tuple]:
        """Finished nodes, and the contracted ones that later blocks may add to unless this is the ``last`` block."""
        waiting = set()
        for end in () if last else (0, len(self.paths) - 1):
            node = self._find(self.same, end)
            while node is not None and node not in waiting:
                waiting.add(node)
                node = self._above(node)
        nodes = sorted((n for n, same in enumerate(self.same) if n == same), key=self.depth.__getitem__, reverse=True)
        lengths = cache(lambda row: [0, *accumulate(self.sizes[row])])
        for node in nodes:
            if node in waiting:
                continue
            self.leaves[node] += not self.children[node]
            above = self._above(node)
            if above is not None:
                total = lengths(self.below[node])
                self._add(above, node)
                self.children[above] += 1
                self.saved[above] += self.saved[node] + (self.convs[node] - 1) * (total[self.depth[node]] - total[self.depth[above]])
        for node in nodes:
            row, depth = self.below[node], self.depth[node]
            path, total = self.paths[row], lengths(self.below[node])
            if node in waiting:
                if self.convs[node]:
                    yield (path[:depth * KEY], self.sizes[row][:depth], self.conv[node], self.convs[node], self.children[node], self.leaves[node],
                           self.saved[node], self.ends[node], depth, None, None, None)
                continue
            above = self._above(node)
            start = -1 if above is None else self.depth[above]
            known = above is None or above not in waiting
            name = blake2b(path[:max(start, 0) * KEY], digest_size=KEY)
            parent = None if known else name.digest()
            over = self.conv[above] if known and above is not None else None
            for at in range(start + 1, depth + 1):  # nodes without a branch share the members of the next one that has one
                if named and at:
                    name.update(path[(at - 1) * KEY:at * KEY])
                yield (None, None, self.conv[node], self.convs[node], self.children[node] if at == depth else 1, self.leaves[node],
                       self.saved[node] + (self.convs[node] - 1) * (total[depth] - total[max(at - 1, 0)]),
                       (at == depth and self.ends[node]) or NOBODY, at, over, parent, name.digest() if named else None)
                over, parent = self.conv[node], None


def _merge(size: int, last: bool, named: bool):
    kinds = [pa.binary(), pa.list_(pa.int64()), *[pa.int64()] * 5, pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    names = [part.split()[0] for part in NODES.split(", ")]

    def output(rows: dict[str, list]) -> Iterator[pa.RecordBatch]:
        found = list(Forest(rows).rows(last, named))
        for start in range(0, len(found), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found[start:start + 10_000]), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {name: [] for name in names[:8]}
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size).to_pydict()
                for name, values in rows.items():
                    values.extend(part[name])
                if len(rows["path"]) >= size and not last:
                    yield from output(rows)
                    rows = {name: [] for name in rows}
        if rows["path"]:
            yield from output(rows)

    return run


def prefix_nodes(turns: DataFrame, others: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """All nodes of the prefix tree of ``turns`` (conv_id, turn, role, text).

    ``others`` may name conversations (conv_id) that have no turns.  Per node:

    * conv_id, depth - its least member and its number of turns, which identify it;
    * parent_conv_id - the same for its parent (NULL for the root);
    * n_convs, n_children, n_leaves - members, children and childless nodes below it, itself included;
    * saved_tokens - text bytes that need no repetition in it and all nodes below it;
    * ends_sha256 - hash of the ids, in order and joined by commas, of members without further turns.

    Without conversations there are no nodes.
    """
    found = saved(sequences(turns, others), "prefix-tree-sequences")
    # Paths can be long, so their conversations meet by a hash of them.
    same = F.unhex(F.sha2("path", 256)).alias("same")
    ends = found.select(same, "conv_id").repartition("same").sortWithinPartitions("same", "conv_id").mapInArrow(_ends, "same binary, ends string")
    zero: Column = F.lit(0).cast("long")
    rows = (
        found.select(same, "conv_id", "path", "sizes").groupBy("same")
        .agg(F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
        .join(ends, "same").select("path", "sizes", "conv_id", "n_convs", *(zero.alias(n) for n in ("n_children", "n_leaves", "saved_tokens")), F.col("ends").alias("ends_sha256"))
    )
    levels: list[DataFrame] = []
    left = found.count()
    while left:
        last = left <= block
        ordered = (rows.repartition(1) if last else rows.repartitionByRange("path")).sortWithinPartitions("path")
        merged = saved(ordered.mapInArrow(_merge(block, last, bool(levels)), NODES), "prefix-tree-nodes")
        levels.append(merged.where("path IS NULL"))
        rows = merged.where("path IS NOT NULL").select(*(part.split()[0] for part in CARRIED.split(", ")))
        before, left = left, 0 if last else rows.count()
        if 2 * left > before:  # long paths with a branch at nearly every turn hardly shrink
            block *= 4
    if not levels:
        return found.sparkSession.createDataFrame([], NODES).select(*RESULT)
    nodes = reduce(DataFrame.union, levels)
    upper = nodes.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("over"))
    return (
        nodes.where("parent IS NULL").select(*RESULT)
        .union(nodes.where("parent IS NOT NULL").join(upper, "parent").withColumn("parent_conv_id", F.col("over")).select(*RESULT))
    )


RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
