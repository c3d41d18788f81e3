"""Command-line entry: ``python -m halyard <job> [input] [output]``.

Jobs that read delivered files take the file (or folder) as the program
argument:

    candy <csv>                    totals per state and colour, and the group count
    candy-state <csv> [state]      totals per colour for one state (default CA)
    trips <csv>                    the three typed reads of the trip file
    fire <csv> <parquet-out>       load, parse dates, write Parquet, then the yearly reports
    iot <json>                     load readings and the per-country reports
    flights <csv>                  top delays and delay bands, in SQL and DataFrame form
    tables <folder> <job> [...]    any ``*_job`` function over <folder>/<table>.parquet

Jobs on the HR database take its address and credentials from the settings
``spark.halyard.jdbc.url``, ``user``, ``password`` and ``driver``:

    hr-employees                   schema and row count of the employees table
    hr-salaries <csv-out>          top salary records, saved as compressed CSV and as table aces
    hr-titles [title]              a title's records with their status, saved as left_table and left_df
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from halyard.plans import bikes, candy, fire, flights, hr, iot
from halyard.session import RECOMMENDED_CONF
from halyard.sources.jdbc import JdbcSettings


def _session(name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"halyard-{name}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="halyard", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("paths", nargs="*")
    parser.add_argument("--rows", type=int, default=20, help="rows to show per result")
    args = parser.parse_args(argv)
    spark = _session(args.job)
    n = args.rows
    if args.job == "candy":
        candy.candy_report(spark, args.paths[0]).show(n)
    elif args.job == "candy-state":
        state = args.paths[1] if len(args.paths) > 1 else "CA"
        candy.candy_report(spark, args.paths[0], state).show(n)
    elif args.job == "trips":
        trips = bikes.load_trips(spark, args.paths[0])
        bikes.trips_by_destination(trips).show(n, truncate=False)
    elif args.job == "fire":
        calls = fire.load_fire_calls(spark, args.paths[0], args.paths[1])
        for report in (fire.fire_call_types(calls), fire.fire_busiest_months(calls), fire.fire_busiest_neighborhoods(calls),
                       fire.fire_response_delay(calls), fire.fire_busiest_weeks(calls), fire.fire_neighborhood_zip_counts(calls)):
            report.show(n, truncate=False)
    elif args.job == "iot":
        readings = iot.load_readings(spark, args.paths[0])
        for report in (iot.iot_low_battery(readings), iot.iot_co2_by_country(readings), iot.iot_sensor_ranges(readings),
                       iot.iot_country_profile(readings)):
            report.show(n, truncate=False)
    elif args.job == "flights":
        parsed = flights.read_flights_csv(spark, args.paths[0])
        flights.flight_top_delays(parsed).show(n)
        flights.flight_top_delays_sql(spark, "us_delay_flights_tbl").show(n)
        flights.flight_delay_bands(parsed).show(n)
        flights.flight_origin_period(parsed).show(n)
    elif args.job == "hr-employees":
        hr.employee_count_remote(spark, JdbcSettings.from_conf(spark)).show(n)
    elif args.job == "hr-salaries":
        settings = JdbcSettings.from_conf(spark)
        hr.export_top_salaries(hr.top_salaries_remote(spark, settings), args.paths[0], settings).show(n)
    elif args.job == "hr-titles":
        hr.title_status_remote(spark, JdbcSettings.from_conf(spark), *args.paths[:1]).show(n)
    elif args.job == "tables":
        folder, job = args.paths[0], args.paths[1]
        module_name, func_name = job.rsplit(".", 1)
        func = getattr(importlib.import_module(f"halyard.plans.{module_name}"), func_name)
        func(spark, folder).show(n, truncate=False)
    else:
        parser.error(f"unknown job {args.job!r}")


if __name__ == "__main__":
    main()
