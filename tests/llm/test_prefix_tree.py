"""The prefix tree against one built from dictionaries, in one and in many blocks, and on odd rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from halyard.llm import prefix_tree


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])), leaves[node], saved[node],
         sha256(",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node)))).encode()).hexdigest())
        for node, convs in members.items()
    }


@pytest.mark.parametrize("block", [2000, 40, 3])
def test_tree_equals_one_built_from_dictionaries(spark, block):
    chance = random.Random(8)
    # Made-up chats: few different turns, so that many conversations start alike; some are copies, one is long.
    chats = {n: [(chance.choice("ua"), chance.choice(["hi", "né", "ok then"])) for _ in range(chance.randrange(1, 7))] for n in range(150)}
    chats |= {n: [("u", "hi"), ("a", "same")] for n in range(200, 260)}
    chats |= {300: [("u", str(n)) for n in range(300)], 301: [("u", str(n)) for n in range(299)], 302: [("u", str(n)) for n in range(150)] + [("a", "x")]}
    rows = [(conv, turn, *t) for conv, turns in chats.items() for turn, t in enumerate(turns)]
    chance.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    silent = spark.createDataFrame([(-5,), (400,), (400,), (3,), (None,)], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_nodes(df, silent, block).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(chats | {-5: [], 400: []})


def test_odd_turns(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, 5, "u", "first"), (2, 7, "", ""), (2, 9, "u", "x" * 500_000), (None, 1, "u", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    df = df.withColumn("depth", F.lit("x")).withColumn("path", F.lit("x"))
    expected = plain_tree({1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", ""), ("u", "x" * 500_000)]})
    assert {tuple(r) for r in prefix_tree.prefix_nodes(df).collect()} == expected
    assert prefix_tree.prefix_nodes(df.limit(0)).count() == 0
    assert prefix_tree.prefix_nodes(df.limit(0), df.select("conv_id")).count() == 1
