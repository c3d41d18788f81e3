"""Logs of changes applied at once, against applying them one by one."""

from __future__ import annotations

import random

import pytest

from halyard.operators.changes import apply_log

LOG = "seq long, op string, old_id long, old_name string, new_id long, new_name string"


def one_by_one(table: list[tuple], log: list[tuple], null_safe: bool) -> list[tuple]:
    for _, op, old, old_name, new, new_name in sorted(log):
        if op == "insert":
            table = [*table, (new, new_name)]
        elif op == "delete":
            table = [row for row in table if old is None or row[0] != old]
        else:
            pairs = ((old, new), (old_name, new_name))
            if any(a != b if null_safe else None not in (a, b) and a != b for a, b in pairs):
                table = [(new, new_name) if old is not None and row[0] == old else row for row in table]
    return sorted(table, key=str)


@pytest.mark.parametrize("null_safe", [False, True])
def test_log_equals_changes_one_by_one(spark, null_safe):
    chance = random.Random(1)
    for size, keys in ((40, 3), (60, 12), (0, 5)):
        table = [(k, f"t{k}") for k in range(keys)] + [(None, "without id")]
        log = []
        for seq in range(size):
            op = chance.choice(["insert", "update", "update", "update", "delete"])
            old, new = (chance.choice([*range(keys), None]) for _ in range(2))
            names = [chance.choice(["a", "b", None]), f"n{seq}" if seq % 5 else None]
            log.append((seq, op, None if op == "insert" else old, names[0], None if op == "delete" else new if seq % 3 else old, names[1]))
        chance.shuffle(log)
        got = apply_log(spark.createDataFrame(table, "id long, name string"), spark.createDataFrame(log, LOG), "id", ["name"], ["seq"], null_safe)
        assert sorted((tuple(r) for r in got.collect()), key=str) == one_by_one(table, log, null_safe)


def test_a_thousand_changes_of_one_row_need_few_joins(spark):
    table = spark.createDataFrame([(0, "start"), (5000, "other")], "id long, name string")
    renamed = [(n, "update", n, "x", n + 1, f"n{n}") for n in range(1000)]
    rewritten = [(n, "update", 0, "x", 0, f"n{n}") for n in range(1000)]
    jobs = []
    for log, expected in ((renamed, (1000, "n999")), (rewritten, (0, "n999"))):
        got = apply_log(table, spark.createDataFrame(log, LOG), "id", ["name"], ["seq"])
        assert sorted(tuple(r) for r in got.collect()) == sorted([expected, (5000, "other")])
        jobs.append(str(got._jdf.queryExecution().optimizedPlan()).count("Join"))
    assert max(jobs) <= 3
