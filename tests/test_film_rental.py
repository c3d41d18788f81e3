"""Analyses of the rental log, against SQL over whole tables and on made-up rentals."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from halyard.plans import film_rental, fire
from halyard.streaming import rental_alerts
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

LOG = "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, return_date timestamp_ntz, staff_id long, last_update timestamp_ntz"
START = dt.datetime(2024, 1, 1)


def hours(n):
    return None if n is None else START + dt.timedelta(hours=n)


def log(spark, *rentals):
    """Rows of (rental, taken, copy, customer, returned, saved), times in hours."""
    return spark.createDataFrame([(r, hours(a), copy, who, hours(b), 1, hours(saved)) for r, a, copy, who, b, saved in rentals], LOG)


@pytest.mark.parametrize("job, sql", [
    (film_rental.charge_audit_job, film_rental.RENTAL_CHARGE_AUDIT_SQL), (film_rental.stock_pressure_job, film_rental.RENTAL_STOCK_PRESSURE_SQL),
    (film_rental.film_companions_job, film_rental.RENTAL_FILM_COMPANIONS_SQL)])
def test_jobs_equal_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same(rows_of_spark(job(spark, folder)), rows_of_duck(duck(folder), sql))


def test_stock_pressure_over_months(spark):
    copies = spark.createDataFrame([(1, 5, 1), (2, 5, 1), (3, 6, 1)], "inventory_id long, film_id long, store_id long")
    rentals = log(
        spark, (1, 0, 1, 9, None, 0), (2, 100, 2, 9, None, 100), (2, 100, 2, 9, 4000, 4000),  # copy 1 stays out, copy 2 for months
        (3, 200, 2, 8, 300, 300), (4, 4100, 2, 8, 4100, 4100), (5, 5000, 4, 8, 5001, 5001))  # overlapping, without length, unknown copy
    got = {tuple(r) for r in film_rental.stock_pressure(rentals, copies).collect()}
    assert got == {(1, 5, 2, 2, 3900.0), (1, 6, 1, 0, 0.0)}


def test_companions_of_films_with_common_renters(spark):
    copies = spark.createDataFrame([(n, n, 1) for n in range(1, 6)], "inventory_id long, film_id long, store_id long")
    rented = {1: [1, 2, 3], 2: [1, 2, 3], 3: [3, 4], 4: [9]}
    rows = [(10 * film + who, 0, film, who, None, 1) for film, people in rented.items() for who in people]
    got = [tuple(r) for r in film_rental.film_companions(log(spark, *rows, rows[0]), copies).orderBy("film_id", "place").collect()]
    assert got == [(1, 1, 2, 3, 1.0), (1, 2, 3, 1, 0.25), (2, 1, 1, 3, 1.0), (2, 2, 3, 1, 0.25), (3, 1, 1, 1, 0.25), (3, 2, 2, 1, 0.25)]


def test_companions_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(film_rental, "PAIRS_PER_TASK", 100)
    copies = spark.createDataFrame([(n, n, 1) for n in range(40)], "inventory_id long, film_id long, store_id long")
    found = film_rental.film_companions(log(spark, *((40 * who + film, 0, film, who, None, 1) for who in range(5) for film in range(40))), copies)
    assert "REPARTITION_BY_NUM" in (plan := found._jdf.queryExecution().toString()) and ", 81), REPARTITION_BY_NUM" in plan
    assert [(r.companion_id, r.shared) for r in found.where("film_id = 39").orderBy("place").collect()] == [(n, 5) for n in range(10)]


def test_alerts_are_raised_without_news_and_withdrawn_by_late_records(spark, tmp_out):
    copies = spark.createDataFrame([(1, 5, 1), (2, 5, 1), (3, 5, 1)], "inventory_id long, film_id long, store_id long")
    films = spark.createDataFrame([(5, "FILM", 2)], "film_id long, title string, rental_duration int")
    feed, tables, progress = f"{tmp_out}/feed", f"{tmp_out}/tables", f"{tmp_out}/progress"
    steps = [
        ([(1, 5, 1, 11, None, 5), (2, 30, 2, 12, None, 30)], set(), {1: 11, 2: 12}),
        ([(3, 75, 3, 13, None, 75)], {1}, {1: 11, 2: 12, 3: 13}),  # rental 1 is due at hour 72 and says nothing
        ([(1, 5, 1, 11, 60, 60), (2, 30, 2, 12, 99, 99), (9, 99, 7, 1, None, 99)], {2}, {3: 13}),  # late: 1 was back in time; 2 was not
        ([(2, 30, 2, 12, 99, 99)], {2}, {3: 13}),  # sent again
        ([(4, 400, 1, 14, None, 400)], {2, 3}, {1: 14, 3: 13}),
    ]
    for rows, alerts, held in steps:
        log(spark, *rows).coalesce(1).write.mode("append").parquet(feed)
        rental_alerts.start(spark, feed, tables, progress, copies, films).awaitTermination()
        assert {r.rental_id for r in rental_alerts.overdue(spark, tables).collect()} == alerts
        assert {r.inventory_id: r.customer_id for r in rental_alerts.holders(spark, tables).where("inventory_id < 7").collect()} == held


def test_delay_trend_stays_within_its_error(spark):
    chance = random.Random(4)
    rows = [("A", f"01/{chance.randrange(1, 29):02d}/2020", float(int(chance.expovariate(0.1)))) for _ in range(30_000)]
    rows += [("B", "03/01/2020", 5.0), ("B", "03/28/2020", 7.0), ("B", "03/29/2020", 9.0)]
    odd = [("B", "13/45/2020", 1.0), (None, "03/01/2020", 1.0), ("B", "03/28/2020", None), ("B", "03/28/2020", float("nan"))]
    calls = spark.createDataFrame([*rows, *odd], "Neighborhood string, CallDate string, Delay float")
    for r in fire.delay_trend(fire.daily_delays(calls)).collect():
        first = r.day - dt.timedelta(27)
        period = [d for place, day, d in rows if place == r.Neighborhood and first <= dt.datetime.strptime(day, "%m/%d/%Y").date() <= r.day]
        assert r.delays == len(period)
        for value, share in ((r.median_delay, 0.5), (r.p90_delay, 0.9)):
            assert value in period and sum(d < value for d in period) <= (share + 0.01) * len(period) and sum(d <= value for d in period) >= (share - 0.01) * len(period)
