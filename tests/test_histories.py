"""HR histories and load differences, against SQL over whole tables and plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from halyard.operators import range_tree
from halyard.plans import hr_history, hr_verify
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

DAY = dt.date(2000, 12, 20)
OPEN = dt.date(9999, 1, 1)


@pytest.mark.parametrize("job, sql", [
    (hr_history.employment_history_job, hr_history.HR_EMPLOYMENT_HISTORY_SQL), (hr_history.promotion_raises_job, hr_history.HR_PROMOTION_RAISES_SQL)])
def test_jobs_equal_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def _periods(chance, values, count):
    rows = []
    for _ in range(count):
        start = DAY + dt.timedelta(chance.randrange(30))
        end = chance.choice([OPEN, None, start, start + dt.timedelta(chance.randrange(1, 15))])
        rows.append((chance.randrange(3), chance.choice(values), start, end))
    return rows + rows[:3]  # some are repeated


def test_employment_history_equals_a_count_by_days(spark):
    chance = random.Random(3)
    depts, titles, pays = (_periods(chance, values, 12) for values in (["d1", "d2"], ["Boss", "boss", "Été"], [10, 20, None]))
    frames = [spark.createDataFrame(rows, f"emp_no long, {name}, from_date date, to_date date")
              for rows, name in ((depts, "dept_no string"), (titles, "title string"), (pays, "salary int"))]
    got = hr_history.employment_history(*frames).collect()
    on = lambda rows, emp, day: {v for e, v, start, end in rows if e == emp and end and start <= day < end and v is not None}
    for emp in range(3):
        mine = sorted((r for r in got if r.emp_no == emp), key=lambda r: r.from_date)
        for a, b in zip(mine, mine[1:]):
            assert a.to_date < b.from_date or a.to_date == b.from_date and a[3:] != b[3:]
        for n in range(-2, 60):
            day = DAY + dt.timedelta(n)
            state = tuple(",".join(sorted(on(rows, emp, day))) or None for rows in (depts, titles)) + (max(on(pays, emp, day), default=None),)
            assert [r[3:] for r in mine if r.from_date <= day < r.to_date] == ([state] if any(state) else [])
    assert hr_history.employment_history(*(f.limit(0) for f in frames)).count() == 0


def test_raises_take_the_nearest_pay_on_either_side(spark):
    day = lambda n: DAY + dt.timedelta(n)
    titles = [(1, "B", day(0), None), (1, "A", day(0), None), (1, "B", day(10), None), (1, "B", day(12), None), (1, "C", day(20), None), (2, "A", day(0), None), (2, "B", day(5), None)]
    pays = [(1, 100, day(1), None), (1, 90, day(1), None), (1, None, day(9), None), (1, 150, day(10), None), (1, 300, day(15), None), (2, 0, day(1), None), (2, 5, day(6), None)]
    got = hr_history.promotion_raises(spark.createDataFrame(titles, "emp_no long, title string, from_date date, to_date date"),
                                      spark.createDataFrame(pays, "emp_no long, salary int, from_date date, to_date date"))
    # A to B: employee 1 rose from 100 to 150, employee 2 came from no pay; no pay follows the change to C.
    assert sorted(tuple(r) for r in got.collect()) == [(2000, "A", "B", 2, 1, 0.5), (2001, "B", "C", 1, 0, None)]


def test_one_changed_row_leads_to_one_range(spark):
    rows = spark.range(200_000).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    tree = lambda df: range_tree.range_tree(df, ["k", "v"], F.col("k")).withColumn("table_name", F.lit("t"))
    changed = rows.withColumn("v", F.when(F.col("k") == 77_777, "y").otherwise(F.col("v")))
    assert [tuple(r) for r in range_tree.differing_ranges(tree(rows), tree(changed.orderBy(F.desc("k")))).collect()] == [("t", 77_777 // range_tree.KEYS)]
    assert range_tree.differing_ranges(tree(rows), tree(rows.repartition(3))).isEmpty()


def test_load_differences_against_a_kept_manifest(spark):
    employee = lambda n, name: (n, DAY, name, "Doe", "F", DAY)
    schema = "emp_no long, birth_date date, first_name string, last_name string, gender string, hire_date date"
    rows = [employee(n, "Ann") for n in range(5000)] + [employee(None, "Nil"), employee(7, "Ann")]
    earlier = {"employees": spark.createDataFrame(rows, schema), "departments": spark.createDataFrame([("d1", "Sales")], "dept_no string, dept_name string")}
    later = {"employees": spark.createDataFrame([*rows[:4000], *rows[4001:-1], employee(9000, None)], schema), "departments": earlier["departments"]}
    hr_verify.keep_manifest(hr_verify.load_manifest(earlier), "kept_manifest_test")
    found = hr_verify.load_manifest(later)
    kept = spark.table("kept_manifest_test")
    verdicts = {r.table_name: (r.records_match, r.fingerprint_match) for r in hr_verify.compare_manifests(kept, found).collect()}
    assert verdicts == {"employees": ("DIFFERS", "DIFFERS"), "departments": ("OK", "OK")}
    got = {(r.row_text.split("#")[0], r.earlier_rows, r.later_rows) for r in hr_verify.load_differences(earlier, later, kept, found).collect()}
    assert got == {("4000", 1, 0), ("7", 2, 1), ("9000", 0, 1)}
    assert hr_verify.load_differences(earlier, earlier, kept, hr_verify.load_manifest(earlier)).count() == 0
