"""Operators on small hand-made tables, including NULLs, ties and repeated rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from halyard.operators import audit, checksum, latest, maintenance
from halyard.sources import partitioned

D = dt.date


def test_latest_per_key_breaks_ties(spark):
    df = spark.createDataFrame(
        [(1, "d002", D(2000, 1, 1)), (1, "d001", D(2000, 1, 1)), (1, "d009", D(1999, 1, 1)), (2, "d005", None)],
        "emp_no long, dept_no string, from_date date",
    )
    out = latest.latest_per_key(df, ["emp_no"], [F.desc("from_date"), F.asc("dept_no")])
    assert sorted((r.emp_no, r.dept_no) for r in out.collect()) == [(1, "d001"), (2, "d005")]


def test_rows_at_group_max_zero_one_or_several(spark):
    df = spark.createDataFrame(
        [
            (1, "a", D(2000, 1, 1), D(2001, 1, 1)),
            (1, "b", D(1999, 1, 1), D(9999, 1, 1)),  # employee 1: maxima come from different rows
            (2, "a", D(2000, 1, 1), D(9999, 1, 1)),
            (2, "b", D(2000, 1, 1), D(9999, 1, 1)),  # employee 2: two rows hold both maxima
            (3, "c", D(2000, 1, 1), D(2002, 1, 1)),
        ],
        "emp_no long, dept_no string, from_date date, to_date date",
    )
    out = latest.rows_at_group_max(df, ["emp_no"], ["from_date", "to_date"])
    assert out.columns == df.columns
    assert sorted((r.emp_no, r.dept_no) for r in out.collect()) == [(2, "a"), (2, "b"), (3, "c")]


# The nine departments of the public HR sample database, whose load test
# publishes these chained digests of (dept_no, dept_name) in dept_no order.
SAMPLE_DEPARTMENTS = [
    ("d001", "Marketing"),
    ("d002", "Finance"),
    ("d003", "Human Resources"),
    ("d004", "Production"),
    ("d005", "Development"),
    ("d006", "Quality Management"),
    ("d007", "Sales"),
    ("d008", "Research"),
    ("d009", "Customer Service"),
]
SAMPLE_DEPARTMENTS_MD5 = "d1af5e170d2d1591d776d5638d71fc5f"
SAMPLE_DEPARTMENTS_SHA1 = "4b315afa0e35ca6649df897b958345bcb3d2b764"


def test_chained_digest_reproduces_published_values(spark, tmp_out):
    df = spark.createDataFrame(list(reversed(SAMPLE_DEPARTMENTS)), "dept_no string, dept_name string").repartition(3)
    grouped = checksum.chained_digest(df, F.lit(0), ["dept_no"], ["dept_no", "dept_name"], ["md5", "sha1"]).collect()
    assert [(r.records, r.md5, r.sha1) for r in grouped] == [(9, SAMPLE_DEPARTMENTS_MD5, SAMPLE_DEPARTMENTS_SHA1)]


def _serial_chain(rows, algo="md5"):
    c = ""
    for r in rows:
        parts = [str(x) for x in r if x is not None]
        s = c if not parts else c + "#" + "#".join(parts)
        c = hashlib.new(algo, s.encode()).hexdigest()
    return c


def test_chained_digest_per_range_is_partitioning_independent(spark):
    rows = [(e, s, D(1990 + (e + (s or 0)) % 10, 1, 1)) for e in range(0, 250, 7) for s in (None, 10, 20)]
    rows += rows[:5]  # exact repeats
    df = spark.createDataFrame(rows, "emp_no long, salary int, from_date date")
    cols = ["emp_no", "salary", "from_date"]
    want = {}
    for bucket in {e // 100 for e, _, _ in rows}:
        mine = sorted((r for r in rows if r[0] // 100 == bucket), key=lambda r: (r[0], r[2], r[1] is not None, r[1] or 0))
        want[bucket] = (len(mine), _serial_chain(mine))
    most = max(count for count, _ in want.values())
    assert most > min(count for count, _ in want.values())
    # Groups of more than ``whole`` rows are spread over tasks: all, some and none of them.
    for parts, ranges, whole in ((1, 1, 0), (5, 2, 0), (3, 7, 0), (2, 40, 0), (3, 7, most - 1), (3, 7, most)):
        got = checksum.chained_digest(
            df.repartition(parts), F.floor(F.col("emp_no") / 100), ["emp_no", "from_date"], cols, partitions=ranges, whole_rows=whole
        )
        assert {r["__g"]: (r.records, r.md5) for r in got.collect()} == want


def test_one_long_range_over_many_partitions(spark, tmp_out):
    rows = [(i, f"name {i % 7}", None if i % 5 == 0 else D(2000, 1, 1 + i % 28)) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, name string, d date").repartition(4)
    want = _serial_chain(sorted(rows))
    for group, partitions, whole in ((F.lit(0), 7, 0), (F.lit(0), None, 199), (F.lit(0), 7, 200), (F.lit(None), 7, 0)):
        (got,) = checksum.chained_digest(df, group, ["k"], ["k", "name", "d"], ["md5"], partitions, whole).collect()
        assert (got.records, got.md5) == (200, want)
    empty = df.where("k < 0")
    assert checksum.chained_digest(empty, F.lit(0), ["k"], ["k", "name", "d"]).collect() == []


def test_fingerprint_is_order_independent_and_detects_changes(spark):
    rows = [(i, None if i % 3 == 0 else f"v{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "id long, v string")

    def fp(d):
        return tuple(checksum.fingerprint(d, ["id", "v"]).first())

    want = sum(int(hashlib.md5(f"{i}#{v if v is not None else chr(92) + 'N'}".encode()).hexdigest()[:15], 16) for i, v in rows)
    assert fp(df) == (50, want)
    assert fp(df.repartition(7).orderBy(F.desc("id"))) == (50, want)
    changed = df.withColumn("v", F.when(F.col("id") == 4, F.lit("x")).otherwise(F.col("v")))
    assert fp(changed)[1] != want
    assert fp(df.where("id < 0")) == (0, 0)


def test_audits(spark):
    parent = spark.createDataFrame([(1,), (2,)], "emp_no long")
    child = spark.createDataFrame([(1, "a"), (3, "b"), (3, "c"), (None, "d")], "emp_no long, t string")
    fk = audit.audit_foreign_key(child, "child", "emp_no", parent, "emp_no").collect()
    assert [(r.missing_value, r.rows) for r in fk] == [("3", 2)]
    dup = spark.createDataFrame([(1, D(2000, 1, 1)), (1, D(2000, 1, 1)), (None, None), (None, None)], "e long, d date")
    u = sorted((r.key_value, r.rows) for r in audit.audit_unique(dup, "t", ["e", "d"]).collect())
    assert u == [("1|2000-01-01", 2), ("\\N|\\N", 2)]
    people = spark.createDataFrame([("M", "Al"), ("m", None), ("X", "Bartholomew"), (None, "Cy")], "gender string, name string")
    rules = [audit.Rule("gender", "not_null"), audit.Rule("gender", "domain", ("M", "F"), ignore_case=True),
             audit.Rule("name", "max_length", 5)]
    got = {(r.column_name, r.rule): r.violations for r in audit.audit_domain(people, "p", rules).collect()}
    assert got == {("gender", "not_null"): 1, ("gender", "domain"): 1, ("name", "max_length"): 1}


def test_snapshot_maintenance(spark):
    pay = spark.createDataFrame([(1, 10), (2, 14), (3, None)], "payment_id long, rental_id long")
    gone = spark.createDataFrame([(14,), (99,)], "rental_id long")
    out = sorted(tuple(r) for r in maintenance.delete_set_null(pay, "rental_id", gone).collect())
    assert out == [(1, 10), (2, None), (3, None)]
    links = spark.createDataFrame([(7, 10), (8, 11), (9, None)], "actor_id long, film_id long")
    key_map = spark.createDataFrame([(10, 1000010)], "old_id long, new_id long")
    out = sorted(tuple(r) for r in maintenance.update_key_cascade(links, "film_id", key_map).collect())
    assert out == [(7, 1000010), (8, 11), (9, None)]
    existing = spark.createDataFrame([(5,), (42,)], "film_id long")
    new = spark.range(100).repartition(4).select(F.col("id").alias("n"))
    ids = [r.film_id for r in maintenance.assign_new_ids(new, existing, "film_id").collect()]
    assert len(set(ids)) == 100 and min(ids) > 42


def test_sync_updates_null_blind_and_null_safe(spark):
    derived = spark.createDataFrame([(1, "A", "x"), (2, "B", None), (3, "C", "z")], "film_id long, title string, description string")
    changes = spark.createDataFrame(
        [
            (1, "A", "x", 1, "A", None),  # to NULL
            (2, "B", None, 2, "B", "restored"),  # from NULL
            (3, "C", "z", 30, "C", "z"),  # id change
        ],
        "old_film_id long, old_title string, old_description string, new_film_id long, new_title string, new_description string",
    )
    blind = sorted(tuple(r) for r in maintenance.sync_updates(derived, changes, "film_id", ["title", "description"]).collect())
    assert blind == [(1, "A", "x"), (2, "B", None), (30, "C", "z")]
    safe = sorted(tuple(r) for r in maintenance.sync_updates(derived, changes, "film_id", ["title", "description"], null_safe=True).collect())
    assert safe == [(1, "A", None), (2, "B", "restored"), (30, "C", "z")]


def test_delete_restrict(spark):
    proposed = spark.createDataFrame([(100,), (200,)], "customer_id long")
    rental = spark.createDataFrame([(100,), (100,), (5,)], "customer_id long")
    payment = spark.createDataFrame([(5,)], "customer_id long")
    out = maintenance.delete_restrict(proposed, "customer_id", {"rental": (rental, "customer_id"), "payment": (payment, "customer_id")})
    assert [tuple(r) for r in out.collect()] == [(100, "rental", 2)]


def test_range_partitions_and_pruning(spark, tmp_out):
    bounds = partitioned.yearly_bounds(1985, 1987, 12, 31)
    df = spark.createDataFrame(
        [(1, D(1985, 12, 30)), (2, D(1985, 12, 31)), (3, None), (4, D(1990, 1, 1)), (5, D(1984, 1, 1))], "id long, d date"
    )
    tagged = partitioned.write_range_partitioned(df, tmp_out, "d", bounds)
    assert dict((r.id, r.range_part) for r in tagged.collect()) == {1: "p01", 2: "p02", 3: "p01", 4: "p04", 5: "p01"}
    read = partitioned.pruned_read(spark, tmp_out, "d", bounds, D(1986, 1, 1), D(1986, 6, 1))
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "p02" in plan
    assert read.collect() == []
    read = partitioned.pruned_read(spark, tmp_out, "d", bounds, D(1985, 12, 31), D(1986, 6, 1))
    assert [r.id for r in read.collect()] == [2]
    with pytest.raises(Exception, match="beyond the last range bound"):
        df.select(partitioned.range_part(F.col("d"), bounds, catch_all=False)).collect()
