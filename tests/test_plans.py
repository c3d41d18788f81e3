"""Named analyses: flags, SQL and DataFrame forms, readers, and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from halyard.plans import candy, fire, flights, hr, iot, rental
from halyard.sources import files
from halyard.sources.schemas import TRIPS_DDL, TRIPS_SCHEMA

D = dt.date


def _sf(data_dir, sf="sf0.01"):
    return os.path.join(data_dir, sf)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_declared_csv_binds_by_position_and_nulls_bad_cells(spark, tmp_out):
    path = os.path.join(tmp_out, "trips.csv")
    header = "trip_id,starttime,stoptime,bikeid,tripduration,from_station_id,from_station_name,to_station_id,to_station_name,usertype,gender,birthyear"
    # Made-up trips: a malformed integer, a quoted name with a comma, and a trailing space.
    with open(path, "w") as fh:
        fh.write(header.replace("trip_id,starttime", "starttime,trip_id") + "\n")
        fh.write('1,2018-01-01 00:00:00,2018-01-01 00:10:00,7,600,3,"A St, North",4,B Ave ,Subscriber,Male,1980\n')
        fh.write("2,2018-01-01 00:00:00,2018-01-01 00:10:00,x8,600,3,C,4,D,Customer,,\n")
    for schema in (TRIPS_SCHEMA, TRIPS_DDL):
        rows = files.csv_declared(spark, path, schema).collect()
        assert [r.trip_id for r in rows] == [1, 2]
        assert rows[0].from_station_name == "A St, North" and rows[0].to_station_name == "B Ave "
        assert rows[1].bikeid is None and rows[1].gender is None and rows[1].birthyear is None
    assert files.csv_strings(spark, path).count() == 2


def test_csv_round_trip_keeps_spaces(spark, tmp_out):
    df = spark.createDataFrame([(" a ", 1), ("b ", None), (None, 3)], "State string, Count int")
    files.write_csv(df, tmp_out)
    back = files.csv_inferred(spark, tmp_out)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_candy_totals_null_groups(spark):
    df = spark.createDataFrame(
        [("CA", "Blue", 10), ("CA", "Blue", 10), ("CA", "blue", 5), ("CA", None, None), (None, "Red", 1)],
        "State string, Color string, Count int",
    )
    out = [tuple(r) for r in candy.candy_totals(df).collect()]
    assert out == [("CA", "Blue", 20), ("CA", "blue", 5), (None, "Red", 1), ("CA", None, None)]
    assert [tuple(r) for r in candy.candy_totals_for_state(df, "CA").collect()] == [("CA", "Blue", 20), ("CA", "blue", 5), ("CA", None, None)]


FLIGHTS = [
    ("01010900", "99", "100", "ORD", "LAX"),
    ("01020900", "1642", "100", "ORD", "LAX"),
    ("02290900", "500", "100", "ORD", "LAX"),  # 29 February does not exist in 1970
    ("03050900", "60", "200", "ORD", "DEN"),
    ("03100900", "N/A", "200", "ORD", "DEN"),
    ("03200900", None, "200", "SFO", "DEN"),
    ("12250900", "0", "300", "ORD", "BOS"),
    ("05020900", "-5", "300", "ORD", "BOS"),
]


@pytest.fixture()
def flight_rows(spark):
    raw = spark.createDataFrame(FLIGHTS, "date string, delay string, distance string, origin string, destination string")
    parsed = flights.parse_flights(raw)
    parsed.createOrReplaceTempView("flights_t")
    return parsed


def test_flight_top_delays_text_and_numeric_order(spark, flight_rows):
    text = [r.delay for r in flights.flight_top_delays(flight_rows, 3).collect()]
    assert text == ["99", "60", "500"]
    numeric = [r.delay for r in flights.flight_top_delays(flight_rows, 3, numeric=True).collect()]
    assert numeric == ["1642", "500", "99"]
    for n in (False, True):
        assert flights.flight_top_delays(flight_rows, 10, n).collect() == flights.flight_top_delays_sql(spark, "flights_t", 10, n).collect()
    labelled = {r.delay: (r.winter_month, r.holiday) for r in flights.flight_top_delays(flight_rows, 10).collect()}
    assert labelled["99"] == ("Winter", "Holiday") and labelled["500"] == ("Not Winter", "Not Holiday")


def test_flight_delay_bands_gaps_and_closed(spark, flight_rows):
    open_ = {r.delay: r.Flight_Delays for r in flights.flight_delay_bands(flight_rows).collect()}
    assert open_["60"] == "Early" and open_["N/A"] == "Early" and open_[None] == "Early" and open_["0"] == "No Delays"
    closed = {r.delay: r.Flight_Delays for r in flights.flight_delay_bands(flight_rows, close_gaps=True).collect()}
    assert closed["60"] == "Tolerable Delays" and closed["N/A"] is None and closed[None] is None and closed["-5"] == "Early"
    for gaps in (False, True):
        a = sorted(map(str, flights.flight_delay_bands(flight_rows, gaps).collect()))
        b = sorted(map(str, flights.flight_delay_bands_sql(spark, "flights_t", gaps).collect()))
        assert a == b


def test_flight_origin_period_forms_agree(spark, flight_rows):
    a = flights.flight_origin_period(flight_rows).collect()
    assert [r.delay for r in a] == ["60", "N/A"]
    assert sorted(map(str, a)) == sorted(map(str, flights.flight_origin_period_sql(spark, "flights_t").collect()))


def test_fire_week_and_delay_flags(spark):
    calls = spark.createDataFrame(
        [(1, "12/31/2018", "A", 1.0), (2, "12/30/2018", "A", 3.0), (3, "01/01/2019", "B", None), (4, "13/45/2018", "B", 2.0)],
        "CallNumber int, CallDate string, Neighborhood string, Delay float",
    )
    weeks = {r.Week_Of_the_Year: r.calls for r in fire.fire_busiest_weeks(calls, 2018).collect()}
    assert weeks == {1: 1, 52: 1}
    iso = {r.Week_Of_the_Year: r.calls for r in fire.fire_busiest_weeks(calls, 2019, iso_year=True).collect()}
    assert iso == {1: 2}
    best = [r.Neighborhood for r in fire.fire_response_delay(calls, 2019, 5).collect()]
    assert best == ["B"]
    worst = [(r.Neighborhood, r.avg_delay) for r in fire.fire_response_delay(calls, 2018, 5, worst_first=True).collect()]
    assert worst == [("A", 2.0)]


def test_fire_year_filter_is_pushed_to_parquet(spark, data_dir, tmp_out):
    calls = fire.with_parsed_call_date(files.table(spark, _sf(data_dir), "fire_calls"))
    files.write_parquet(calls, tmp_out)
    months = fire.fire_busiest_months(files.parquet(spark, tmp_out), 2018)
    plan = _plan(months)
    assert "PushedFilters: [IsNotNull(CallDate), GreaterThanOrEqual(CallDate" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<CallNumber:int,CallDate:timestamp>" in plan


def test_no_python_or_cartesian_in_report_plans(spark, data_dir):
    sf = _sf(data_dir)
    plans = [
        hr.hr_department_headcount_job(spark, sf),
        hr.hr_full_employees_job(spark, sf),
        iot.iot_country_profile_job(spark, sf),
    ]
    for df in plans:
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "CartesianProduct" not in p


def test_latest_assignment_limits_rows_before_the_shuffle(spark, data_dir):
    df = hr.employee_dept(files.table(spark, _sf(data_dir), "dept_emp"), files.table(spark, _sf(data_dir), "departments"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert p.count("WindowGroupLimit") == 2  # partial before the exchange, final after it


def test_rental_rewards_requires_positive_minimums(spark):
    with pytest.raises(ValueError):
        rental.rewards({}, 0, 5.0, D(1998, 4, 15))


def test_customer_balance_edge_cases(spark):
    t = {
        "customer": spark.createDataFrame([(1,), (2,), (3,)], "customer_id long"),
        "rental": spark.createDataFrame(
            [
                (1, dt.datetime(2000, 1, 1, 23), 10, dt.datetime(2000, 1, 9, 1)),  # 8 calendar days, 3 allowed
                (1, dt.datetime(2000, 1, 2), 10, dt.datetime(2000, 3, 1)),  # returned after as_of: counted in full
                (2, dt.datetime(2000, 1, 3), 10, None),  # not returned: no late fee
                (2, dt.datetime(2000, 2, 1), 10, None),  # after as_of: not counted
            ],
            "customer_id long, rental_date timestamp_ntz, inventory_id long, return_date timestamp_ntz",
        ),
        "inventory": spark.createDataFrame([(10, 100)], "inventory_id long, film_id long"),
        "film": spark.createDataFrame([(100, "999.99", 3)], "film_id long, rental_rate string, rental_duration int")
        .withColumn("rental_rate", F.col("rental_rate").cast("decimal(5,2)")),
        "payment": spark.createDataFrame(
            [(1, "1.00", dt.datetime(2000, 1, 10)), (2, "5.00", dt.datetime(2000, 2, 10))],
            "customer_id long, amount string, payment_date timestamp_ntz",
        ).withColumn("amount", F.col("amount").cast("decimal(5,2)")),
    }
    out = {r.customer_id: r.balance for r in rental.customer_balance(t, dt.datetime(2000, 1, 15)).collect()}
    # Customer 1: fees 2 x 999.99, late 5 + 56 days, paid 1.00.
    assert {k: str(v) for k, v in out.items()} == {1: "2059.98", 2: "999.99", 3: "0.00"}


def test_sql_functions_answer_like_the_tables(spark):
    employees = spark.createDataFrame(
        [(1, "Ann", "Lee"), (2, "Bo", None), (3, "Cy", "Dee")], "emp_no long, first_name string, last_name string"
    )
    dept_emp = spark.createDataFrame(
        [(1, "d002", D(2000, 1, 1)), (1, "d001", D(2000, 1, 1)), (3, "d099", D(1999, 1, 1))],
        "emp_no long, dept_no string, from_date date",
    )
    departments = spark.createDataFrame([("d001", "Sales"), ("d002", "Legal")], "dept_no string, dept_name string")
    hr.register_sql_functions(spark, employees, dept_emp, departments)
    employees.createOrReplaceTempView("people")
    got = {
        r.emp_no: (r.n, r.d, r.dn)
        for r in spark.sql(
            "SELECT emp_no, employee_name(emp_no) AS n, employee_dept_no(emp_no) AS d, "
            "employee_dept_name(emp_no) AS dn FROM people"
        ).collect()
    }
    assert got == {1: ("Ann Lee", "d001", "Sales"), 2: (None, None, None), 3: ("Cy Dee", "d099", None)}


def test_stock_table_functions(spark):
    t = {
        "inventory": spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 10, 2), (4, 11, 1)], "inventory_id long, film_id long, store_id long"),
        "rental": spark.createDataFrame(
            [(1, None), (1, D(2000, 1, 2)), (2, D(2000, 1, 3)), (9, None)], "inventory_id long, return_date date"
        ).withColumn("customer_id", F.lit(7).cast("long")),
    }
    rental.register_stock_functions(spark, t)
    assert sorted(r.inventory_id for r in spark.sql("SELECT * FROM film_in_stock(10, 1)").collect()) == [2]
    assert [r.inventory_id for r in spark.sql("SELECT * FROM film_not_in_stock(10, 1)").collect()] == [1]
    assert rental.copy_count(rental.film_in_stock(t), 10, 2) == 1
    holders = {r.inventory_id: (r.customer_id, r.open_rentals) for r in rental.inventory_holder(t).collect()}
    assert holders == {1: (7, 1), 2: (None, 0), 3: (None, 0), 4: (None, 0)}


def test_title_status_ignores_case_and_marks_null_end_as_left(spark):
    titles = spark.createDataFrame(
        [(1, "Senior Engineer", D(2000, 1, 1), D(9999, 1, 1)), (2, "senior engineer", D(2000, 1, 1), None),
         (3, "Senior Engineer", D(1990, 1, 1), D(1995, 1, 1)), (4, "Engineer", D(2000, 1, 1), D(9999, 1, 1))],
        "emp_no long, title string, from_date date, to_date date",
    )
    marked = {r.emp_no: r.status for r in hr.title_status(titles).collect()}
    assert marked == {1: "current", 2: "left", 3: "left"}
    assert dict(tuple(r) for r in hr.title_status_counts(titles).collect()) == {"current": 1, "left": 2}
    assert sorted(r.emp_no for r in hr.title_leavers(spark, titles).collect()) == [2, 3]


def test_reconcile_reports_changed_values_and_missing_tables(spark):
    from halyard.plans import hr_verify

    schema = "table_name string, records bigint, fingerprint bigint"
    found = spark.createDataFrame([("same", 1, 7), ("count", 2, 7), ("digest", 3, 7), ("extra", 4, 7)], schema)
    expected = spark.createDataFrame([("same", 1, 7), ("count", 5, 7), ("digest", 3, 8), ("missing", 0, 0)], schema)
    compared = hr_verify.reconcile_fingerprints(found, expected)
    rows = {r.table_name: (r.expected_records, r.found_records, r.records_match, r.fingerprint_match) for r in compared.collect()}
    assert rows == {"same": (1, 1, "OK", "OK"), "count": (5, 2, "DIFFERS", "OK"), "digest": (3, 3, "OK", "DIFFERS"),
                    "extra": (None, 4, "DIFFERS", "DIFFERS"), "missing": (0, None, "DIFFERS", "DIFFERS")}
    assert tuple(hr_verify.verdict(compared).first()) == ("FAIL", "FAIL")
    assert tuple(hr_verify.verdict(hr_verify.reconcile_fingerprints(found, found)).first()) == ("OK", "OK")


def test_title_query_filters_in_the_database():
    assert hr.title_query("Chef d'Orchestre") == (
        "SELECT emp_no, title, from_date, to_date FROM titles WHERE lower(title) = 'chef d''orchestre'")


def test_people_lists(spark):
    """Made-up people; one address has no city and its customer is left out."""
    t = {
        "customer": spark.createDataFrame([(1, "Ann", "Lee", 10, True, 1), (2, "Bo", "Ray", 11, False, 2), (3, "Cy", "Poe", 12, True, 1)],
                                                 "customer_id long, first_name string, last_name string, address_id long, active boolean, store_id long"),
        "staff": spark.createDataFrame([(7, "Di", "Fox", 11, 2)], "staff_id long, first_name string, last_name string, address_id long, store_id long"),
        "address": spark.createDataFrame([(10, "1 Elm", "111", "555-1", 100), (11, "2 Oak", "222", None, 100), (12, "3 Ash", "333", "555-3", 999)],
                                         "address_id long, address string, postal_code string, phone string, city_id long"),
        "city": spark.createDataFrame([(100, "Lund", 5)], "city_id long, city string, country_id long"),
        "country": spark.createDataFrame([(5, "Sweden")], "country_id long, country string"),
    }
    assert sorted(tuple(r) for r in rental.customer_list(t).collect()) == [
        (1, "Ann Lee", "1 Elm", "111", "555-1", "Lund", "Sweden", "active", 1),
        (2, "Bo Ray", "2 Oak", "222", None, "Lund", "Sweden", "", 2)]
    assert [tuple(r) for r in rental.staff_list(t).collect()] == [(7, "Di Fox", "2 Oak", "222", None, "Lund", "Sweden", 2)]


def test_catalogue_rows_per_category(spark):
    t = {
        "film": spark.createDataFrame([(1,), (2,), (3,)], "film_id long"),
        "actor": spark.createDataFrame([(1,)], "actor_id long"),
        # Film 2 has no cast, film 3 only an unknown actor.
        "film_actor": spark.createDataFrame([(1, 1), (9, 3)], "actor_id long, film_id long"),
        "category": spark.createDataFrame([(1, "Art"), (2, "Art"), (3, "War")], "category_id long, name string"),
        "film_category": spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 3), (3, 3)], "film_id long, category_id long"),
    }
    assert {tuple(r) for r in rental.film_list_by_category_count(t).collect()} == {("Art", 1), ("War", 1)}


def test_sensor_reports(spark):
    rows = spark.createDataFrame([("a", 1, 20, 900, 50), ("b", 2, None, 800, 70), ("c", None, -5, None, 60)],
                                 "device_name string, battery_level long, temp long, c02_level long, humidity long")
    assert [tuple(r) for r in iot.iot_low_battery(rows, 2).collect()] == [("a", 1)]
    assert tuple(iot.iot_sensor_ranges(rows).first()) == (-5, 20, 1, 2, 800, 900, 50, 70)


def test_exact_delay_percentiles(spark):
    rows = [("Bay", "01/02/2018", d) for d in (1.0, 2.0, 4.0, 8.0, None)] + [("Bay", "01/02/2019", None), (None, "01/02/2018", 1.0), ("Bay", "bad", 1.0)]
    calls = spark.createDataFrame(rows, "Neighborhood string, CallDate string, Delay float")
    got = {(r.Neighborhood, r.year): (r.median_delay, r.p90_delay) for r in fire.response_delay_percentiles(calls).collect()}
    assert got.keys() == {("Bay", 2018), ("Bay", 2019)} and got["Bay", 2019] == (None, None)
    assert got["Bay", 2018] == pytest.approx((3.0, 6.8))


def test_route_delays_add_up(spark):
    rows = spark.createDataFrame([("A", "B", "10"), ("A", "B", "-4"), ("A", "C", "N/A"), ("B", "A", None)], "origin string, destination string, delay string")
    got = {(r.origin, r.destination): (r.flights, r.known, r.delayed, r.avg_delay) for r in flights.route_delays(rows).collect()}
    assert got == {("A", "B"): (2, 2, 1, 3.0), ("A", "C"): (1, 0, 0, None), ("B", "A"): (1, 0, 0, None),
                   ("A", None): (3, 2, 1, 3.0), ("B", None): (1, 0, 0, None), (None, None): (4, 2, 1, 3.0)}


def test_station_balance(spark):
    from halyard.plans import bikes

    day = "2018-01-0{} 10:00:00".format
    trips = spark.createDataFrame(
        [(1, day(1), day(2), 5, 6), (1, day(1), day(2), 5, 6), (2, day(2), "bad", 6, 5), (3, day(3), day(3), 5, 5), (4, day(3), day(3), None, 6)],
        "trip_id long, starttime string, stoptime string, from_station_id int, to_station_id int")
    got = sorted((r.station_id, r.day.day, r.departures, r.arrivals, r.balance) for r in bikes.station_balance(trips).collect())
    assert got == [(5, 1, 1, 0, -1), (5, 3, 1, 1, -1), (6, 2, 1, 1, 0), (6, 3, 0, 1, 1)]


def test_department_payroll(spark):
    period = "from_date date, to_date date"
    staff = spark.createDataFrame([(1, "d1", D(2000, 1, 1), D(2001, 1, 1)), (1, "d1", D(2000, 1, 1), D(2001, 1, 1)),
                                   (2, "d1", D(2000, 1, 2), D(9999, 1, 1)), (3, "d9", D(1990, 1, 1), D(9999, 1, 1))], "emp_no long, dept_no string, " + period)
    departments = spark.createDataFrame([("d1", "Sales")], "dept_no string, dept_name string")
    pay = spark.createDataFrame([(1, 10, D(1999, 1, 1), D(2002, 1, 1)), (1, 20, D(1999, 6, 1), D(2002, 1, 1)), (1, 30, D(1999, 6, 1), D(2002, 1, 1)),
                                 (1, None, D(1999, 9, 1), D(2002, 1, 1))], "emp_no long, salary int, " + period)
    got = sorted(tuple(r) for r in hr.department_payroll(staff, departments, pay, range(2000, 2003)).collect())
    assert got == [(D(2000, 1, 1), "d1", "Sales", 1, 30), (D(2001, 1, 1), "d1", "Sales", 1, 0), (D(2002, 1, 1), "d1", "Sales", 1, 0)]


def test_call_types_distinct_flag(spark):
    calls = spark.createDataFrame(
        [(1, "01/02/2018", "Fire"), (2, "01/03/2018", "Fire"), (3, "01/04/2018", "Fire "), (4, "01/05/2017", "Other")],
        "CallNumber int, CallDate string, CallType string",
    )
    assert sorted(r.CallType for r in fire.fire_call_types(calls, 2018).collect()) == ["Fire", "Fire "]
    assert sorted(r.CallType for r in fire.fire_call_types(calls, 2018, distinct=False).collect()) == ["Fire", "Fire", "Fire "]


def test_capitalize_first_only_raises_the_first_letter(spark):
    from halyard.functions.text import capitalize_first

    df = spark.createDataFrame([("MARY ANN",), ("o'neil",), ("",), (None,)], "n string")
    assert [r.c for r in df.select(capitalize_first(F.col("n")).alias("c")).collect()] == ["Mary ann", "O'neil", "", None]


def test_film_list_drops_films_without_cast_or_category(spark):
    t = {
        "film": spark.createDataFrame(
            [(1, "A", None, "0.99", 90, "G"), (2, "B", "d", "1.99", 80, "PG"), (3, "C", "d", "2.99", 70, "G")],
            "film_id long, title string, description string, rental_rate string, length int, rating string",
        ).withColumn("rental_rate", F.col("rental_rate").cast("decimal(4,2)")),
        "actor": spark.createDataFrame([(1, "MARY ANN", "ZED"), (2, "lee", "ABLE")], "actor_id long, first_name string, last_name string"),
        "film_actor": spark.createDataFrame([(1, 1), (2, 1), (1, 3)], "actor_id long, film_id long"),
        "category": spark.createDataFrame([(1, "Drama"), (2, "Drama"), (3, "Empty")], "category_id long, name string"),
        "film_category": spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "film_id long, category_id long"),
    }
    rows = {(r.FID, r.category): r.actors for r in rental.film_list(t).collect()}
    # Film 1 is in two categories named Drama, so each cast entry appears twice.
    assert rows == {(1, "Drama"): "MARY ANN ZED, MARY ANN ZED, lee ABLE, lee ABLE"}
    cased = {(r.FID, r.category): r.actors for r in rental.film_list(t, recase=True).collect()}
    assert cased == {(1, "Drama"): "Lee Able, Lee Able, Mary ann Zed, Mary ann Zed"}


def test_rewards_minimums_are_strict(spark):
    t = {
        "payment": spark.createDataFrame(
            [
                (1, "2.50", dt.datetime(1998, 3, 1)), (1, "2.50", dt.datetime(1998, 3, 31, 23, 59)),  # exactly 2 and 5.00
                (2, "2.50", dt.datetime(1998, 3, 5)), (2, "2.51", dt.datetime(1998, 3, 6)), (2, "9.00", dt.datetime(1998, 4, 1)),
            ],
            "customer_id long, amount string, payment_date timestamp_ntz",
        ).withColumn("amount", F.col("amount").cast("decimal(5,2)")),
        "customer": spark.createDataFrame([(1, "a"), (2, "b")], "customer_id long, first_name string"),
    }
    assert [r.customer_id for r in rental.rewards(t, 1, 5.00, D(1998, 4, 15), verbose=False).collect()] == [2]
    assert rental.rewards(t, 2, 5.00, D(1998, 4, 15), verbose=False).count() == 0


def test_two_open_rentals_of_one_copy(spark):
    t = {
        "inventory": spark.createDataFrame([(1, 10, 1)], "inventory_id long, film_id long, store_id long"),
        "rental": spark.createDataFrame([(1, None, 9), (1, None, 4)], "inventory_id long, return_date date, customer_id long"),
    }
    assert [tuple(r) for r in rental.inventory_holder(t).collect()] == [(1, 4, 2)]
    assert [tuple(r) for r in rental.inventory_in_stock(t).collect()] == [(1, False)]


def test_overdue_rentals(spark):
    t = {
        # Rental 1 is two days over, 2 exactly on time, 3 returned, 4 of an unknown copy, 5 by an unknown customer.
        "rental": spark.sql("""SELECT * FROM VALUES
            (1L, 10L, 7L, TIMESTAMP'2020-01-01 23:00', NULL), (2L, 10L, 7L, TIMESTAMP'2020-01-03 01:00', NULL),
            (3L, 10L, 7L, TIMESTAMP'2020-01-01 00:00', TIMESTAMP'2020-01-09 00:00'),
            (4L, 99L, 7L, TIMESTAMP'2020-01-01 00:00', NULL), (5L, 10L, 8L, TIMESTAMP'2020-01-02 00:00', NULL)
            t(rental_id, inventory_id, customer_id, rental_date, return_date)"""),
        "inventory": spark.sql("SELECT 10L AS inventory_id, 3L AS film_id"),
        "film": spark.sql("SELECT 3L AS film_id, 'F' AS title, 3 AS rental_duration"),
        "customer": spark.sql("SELECT 7L AS customer_id, 'A' AS first_name, 'B' AS last_name, 1L AS address_id"),
        "address": spark.sql("SELECT 1L AS address_id, '55' AS phone"),
    }
    rows = sorted(map(tuple, rental.overdue_rentals(t, D(2020, 1, 6)).collect()))
    assert rows == [(1, 7, "A B", "55", 3, "F", 2), (5, 8, None, None, 3, "F", 1)]


def test_snappy_csv_round_trip(spark, tmp_out):
    df = spark.createDataFrame([(1, 100, D(2000, 1, 1), D(2001, 1, 1)), (2, None, D(2000, 2, 1), None)],
                               "emp_no long, salary int, from_date date, to_date date")
    files.write_csv(df, tmp_out, header=False, compression="snappy")
    assert any(name.endswith(".snappy") for name in os.listdir(tmp_out))
    back = spark.read.schema(df.schema).csv(tmp_out).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_top_k_does_not_depend_on_partitioning(spark):
    rows = [(i % 17, (i * 7919) % 50, D(2000, 1, 1 + i % 28), D(2001, 1, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "emp_no long, salary int, from_date date, to_date date")
    want = hr.top_salaries(df, 25).collect()
    for parts in (1, 3, 11):
        assert hr.top_salaries(df.repartition(parts), 25).collect() == want


def test_origin_extract_pushes_the_airport_to_the_scan(spark, tmp_out, flight_rows):
    flights.export_flights(flight_rows, f"{tmp_out}/j", f"{tmp_out}/jl", f"{tmp_out}/p")
    kept = spark.read.parquet(f"{tmp_out}/p").where(F.col("origin") == "ORD")
    assert "EqualTo(origin,ORD)" in _plan(kept)
    out = flights.extract_origin(spark, f"{tmp_out}/p", f"{tmp_out}/o")
    assert out.count() == 7 and out.where(F.col("origin") != "ORD").count() == 0


def test_jdbc_settings_come_from_configuration(spark):
    from halyard.sources.jdbc import JdbcSettings

    spark.conf.set("spark.halyard.jdbc.url", "jdbc:example://db/hr")
    spark.conf.set("spark.halyard.jdbc.user", "reader")
    try:
        settings = JdbcSettings.from_conf(spark)
        assert settings.as_options() == {"url": "jdbc:example://db/hr", "user": "reader"}
    finally:
        spark.conf.unset("spark.halyard.jdbc.url")
        spark.conf.unset("spark.halyard.jdbc.user")
    with pytest.raises(ValueError):
        JdbcSettings.from_conf(spark)


def test_command_line_runs_a_table_job(spark, data_dir, capsys):
    from halyard.__main__ import main

    main(["tables", _sf(data_dir, "sf0.001"), "fire.fire_busiest_months_job", "--rows", "3"])
    out = capsys.readouterr().out
    assert "CallMonth" in out and "CountOfCallNumber" in out


def test_command_line_reads_a_candy_csv(spark, tmp_out, capsys):
    from halyard.__main__ import main

    # Made-up candy counts for the test.
    path = os.path.join(tmp_out, "candy.csv")
    with open(path, "w") as fh:
        fh.write("State,Color,Count\nCA,Red,3\nCA,Red,4\nTX,Blue,1\n")
    main(["candy", path])
    out = capsys.readouterr().out
    assert "groups: 2" in out and "|   CA|  Red|    7|" in out


def test_command_line_runs_the_database_jobs(spark, tmp_out, capsys, monkeypatch):
    from halyard.__main__ import main
    from halyard.sources import jdbc

    # In place of a database: made-up rows for every query, and a list of what would be saved.
    salaries = spark.createDataFrame([(1, 50, D(2000, 1, 1), D(2001, 1, 1))], "emp_no long, salary int, from_date date, to_date date")
    titles = spark.createDataFrame([(1, "Clerk", D(2000, 1, 1), D(9999, 1, 1)), (2, "Clerk", D(2000, 1, 1), D(2001, 1, 1))],
                                   "emp_no long, title string, from_date date, to_date date")
    saved = {}
    monkeypatch.setattr(jdbc, "read_table", lambda spark, settings, table, column: titles)
    monkeypatch.setattr(jdbc, "read_subquery", lambda spark, settings, sql, alias: salaries)
    monkeypatch.setattr(jdbc, "read_query", lambda spark, settings, sql: titles if "'clerk'" in sql else titles.limit(0))
    monkeypatch.setattr(jdbc, "write_table", lambda df, settings, table: saved.update({table: df.count()}))
    spark.conf.set("spark.halyard.jdbc.url", "jdbc:example://db/hr")
    try:
        main(["hr-employees"])
        main(["hr-salaries", f"{tmp_out}/top"])
        main(["hr-titles", "Clerk"])
    finally:
        spark.conf.unset("spark.halyard.jdbc.url")
    assert saved == {"aces": 1, "left_table": 2, "left_df": 1}
    assert spark.read.csv(f"{tmp_out}/top").count() == 1
    assert "employee_count" in capsys.readouterr().out


def test_celsius_profile_converts_fahrenheit(spark):
    readings = spark.createDataFrame(
        [("A", 20, "Celsius", 1000, 50), ("A", 86, "Fahrenheit", 1100, 60), ("B", None, "Celsius", None, None)],
        "cn string, temp long, scale string, c02_level long, humidity long",
    )
    rows = [tuple(r) for r in iot.iot_country_profile_celsius(readings).collect()]
    assert rows == [("A", 25.0, 1050.0, 55.0), ("B", None, None, None)]
    assert [r.avg_temperature for r in iot.iot_country_profile(readings).collect()] == [53.0, None]


def test_sales_reports_drop_broken_links_and_count_each_category(spark):
    dec = "decimal(5,2)"
    t = {
        "payment": spark.createDataFrame(
            [(1, 10, "1.00"), (2, 11, "2.00"), (3, None, "4.00"), (4, 99, "8.00")], "payment_id long, rental_id long, amount string"
        ).withColumn("amount", F.col("amount").cast(dec)),
        "rental": spark.createDataFrame([(10, 100), (11, 101)], "rental_id long, inventory_id long"),
        "inventory": spark.createDataFrame([(100, 1, 1), (101, 2, 2)], "inventory_id long, film_id long, store_id long"),
        "film": spark.createDataFrame([(1,), (2,)], "film_id long"),
        "film_category": spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "film_id long, category_id long"),
        "category": spark.createDataFrame([(1, "Drama"), (2, "Comedy")], "category_id long, name string"),
        "store": spark.createDataFrame([(1, 7, 50), (2, 8, 51)], "store_id long, manager_staff_id long, address_id long"),
        "address": spark.createDataFrame([(50, 5), (51, 6)], "address_id long, city_id long"),
        "city": spark.createDataFrame([(5, "Lyon", 1), (6, "Oslo", 2)], "city_id long, city string, country_id long"),
        "country": spark.createDataFrame([(1, "France")], "country_id long, country string"),
        "staff": spark.createDataFrame([(7, "Ann", "Lee"), (8, "Bo", "Ek")], "staff_id long, first_name string, last_name string"),
    }
    # Payment 3 has no rental and payment 4 an unknown one; store 2's city has no country.
    by_store = [(r.store, r.manager, str(r.total_sales)) for r in rental.sales_by_store(t).collect()]
    assert by_store == [("Lyon,France", "Ann Lee", "1.00")]
    by_category = [(r.category, str(r.total_sales)) for r in rental.sales_by_category(t).collect()]
    assert by_category == [("Drama", "3.00"), ("Comedy", "1.00")]


def test_headcount_counts_former_staff_and_ignores_unknown_departments(spark):
    dept_emp = spark.createDataFrame(
        [
            (1, "d1", D(1990, 1, 1), D(9999, 1, 1)),
            (2, "d1", D(1990, 1, 1), D(1995, 1, 1)),  # left in 1995, still counted
            (3, "d9", D(1990, 1, 1), D(9999, 1, 1)),  # department unknown
            (4, "d2", D(1991, 1, 1), D(1992, 1, 1)),
            (4, "d1", D(1992, 1, 1), D(9999, 1, 1)),
        ],
        "emp_no long, dept_no string, from_date date, to_date date",
    )
    departments = spark.createDataFrame([("d1", "Sales"), ("d2", "Legal"), ("d3", "Empty")], "dept_no string, dept_name string")
    managers = spark.createDataFrame([(1, "d1", D(1990, 1, 1), D(9999, 1, 1))], "emp_no long, dept_no string, from_date date, to_date date")
    employees = spark.createDataFrame([(1, "Ann", "Lee")], "emp_no long, first_name string, last_name string")
    rows = [tuple(r) for r in hr.department_headcount(dept_emp, departments, managers, employees, rollup=True).collect()]
    assert rows == [("d1", "Sales", "Ann Lee", 3), (None, None, None, 3)]


def test_actor_info_sorts_categories_and_titles(spark):
    t = {
        "actor": spark.createDataFrame([(1, "A", "B"), (2, "C", "D")], "actor_id long, first_name string, last_name string"),
        "film_actor": spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 9)], "actor_id long, film_id long"),
        "film_category": spark.createDataFrame([(1, 1), (2, 1), (2, 2), (3, 1)], "film_id long, category_id long"),
        "category": spark.createDataFrame([(1, "Sci"), (2, "Art")], "category_id long, name string"),
        "film": spark.createDataFrame([(1, "Z"), (2, "M"), (3, None)], "film_id long, title string"),
    }
    rows = sorted(map(tuple, rental.actor_info(t).collect()))
    assert rows == [(1, "A", "B", "Art: M; Sci: M, Z"), (2, "C", "D", None)]


def test_latest_manager_and_department_break_ties_by_the_lowest_number(spark):
    # Made-up people; two managers and two assignments start on the same day.
    staff = spark.createDataFrame([(n, D(1960, 1, 1), f"F{n}", "L", "M", D(1990, 1, 1)) for n in (1, 2, 3)],
                                  "emp_no long, birth_date date, first_name string, last_name string, gender string, hire_date date")
    period = "emp_no long, dept_no string, from_date date, to_date date"
    managers = spark.createDataFrame([(3, "d1", D(1995, 1, 1), D(9999, 1, 1)), (2, "d1", D(1995, 1, 1), D(1996, 1, 1)),
                                      (1, "d1", D(1990, 1, 1), D(1995, 1, 1)), (8, "d2", D(1990, 1, 1), D(9999, 1, 1))], period)
    assert sorted(map(tuple, hr.current_manager(managers, staff).collect())) == [("d1", 2, "F2 L"), ("d2", 8, None)]
    worked = spark.createDataFrame([(1, "d2", D(1995, 1, 1), D(9999, 1, 1)), (1, "d1", D(1995, 1, 1), D(1996, 1, 1)),
                                    (2, "d9", D(1995, 1, 1), D(9999, 1, 1))], period)
    departments = spark.createDataFrame([("d1", "One"), ("d2", "Two")], "dept_no string, dept_name string")
    found = {r.emp_no: r.department for r in hr.full_employees(staff, worked, departments).collect()}
    assert found == {1: "One", 2: None, 3: None}


def test_busiest_destinations_order_and_ties(spark):
    from halyard.plans import bikes

    trips = [("Male", "B")] * 2 + [("Male", "A")] * 2 + [("Male", None)] * 2 + [("Female", "C")] * 9 + [(None, "C"), ("Male", "D")]
    found = bikes.trips_by_destination(spark.createDataFrame(trips, "gender string, to_station_name string"), "Male", 3).collect()
    assert [tuple(r) for r in found] == [(None, 2), ("A", 2), ("B", 2)]
