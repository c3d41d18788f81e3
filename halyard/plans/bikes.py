"""Bike-share trips: loading under three schema modes, trips per destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.functions.dates import parse_timestamp
from halyard.sources import files
from halyard.sources.schemas import TRIPS_DDL, TRIPS_SCHEMA

# Reference SQL for trips per destination of male riders (DuckDB dialect).
TRIPS_BY_DESTINATION_SQL = """
SELECT to_station_name, count(*) AS count
FROM bike_trips
WHERE gender = 'Male'
GROUP BY to_station_name
ORDER BY count DESC, to_station_name ASC NULLS FIRST
LIMIT 10
"""


def load_trips(spark: SparkSession, csv_path: str, verbose: bool = True) -> DataFrame:
    """Read the trip CSV three ways and return the typed rows.

    1. every column as text, named by the header;
    2. bound by position to the declared StructType;
    3. bound by position to the equivalent DDL string.

    Schema and row count of each read are printed.  The counts agree because a
    cell that does not parse as its type becomes NULL rather than dropping the
    row.  The rows of the typed read are returned.
    """
    reads = {
        "strings": files.csv_strings(spark, csv_path),
        "struct": files.csv_declared(spark, csv_path, TRIPS_SCHEMA),
        "ddl": files.csv_declared(spark, csv_path, TRIPS_DDL),
    }
    if verbose:
        for mode, df in reads.items():
            print(f"-- {mode} read")
            df.printSchema()
            print(f"rows: {df.count()}")
    return reads["struct"]


def trips_by_destination(trips: DataFrame, gender: str = "Male", n: int = 10) -> DataFrame:
    """The ``n`` destination stations with most trips by riders of ``gender``.

    Ties are broken by station name (NULL first) so the answer is unique.
    Spark plans this as a partial count per task, one shuffle on the station,
    and a per-task top-n merged on one task (TakeOrderedAndProject).
    """
    return (
        trips.where(F.col("gender") == F.lit(gender))
        .groupBy("to_station_name")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("to_station_name"))
        .limit(n)
    )


def trips_by_destination_job(spark: SparkSession, root: str, gender: str = "Male", n: int = 10) -> DataFrame:
    """Busiest destinations from the ``bike_trips`` table under ``root``."""
    return trips_by_destination(files.table(spark, root, "bike_trips"), gender, n)

# Reference SQL for the typed load: the rows as delivered.
BIKE_TRIPS_LOAD_SQL = """
SELECT CAST(trip_id AS BIGINT) AS trip_id, starttime, stoptime, bikeid, tripduration,
       from_station_id, from_station_name, to_station_id, to_station_name, usertype, gender, birthyear
FROM bike_trips
"""


def station_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and running balance of every station and day with movement.

    Copies of a trip count once.  A trip's departure and arrival are counted
    by themselves, each left out if its station or time is missing or invalid.
    """
    moves = trips.dropDuplicates(["trip_id"]).select(F.explode(F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("starttime").alias("time"), F.lit(1).alias("departed")),
        F.struct(F.col("to_station_id").alias("station_id"), F.col("stoptime").alias("time"), F.lit(0).alias("departed")),
    )).alias("m")).select("m.station_id", F.to_date(parse_timestamp("m.time", "yyyy-MM-dd HH:mm:ss")).alias("day"), "m.departed")
    daily = (
        moves.where("station_id IS NOT NULL AND day IS NOT NULL").groupBy("station_id", "day")
        .agg(F.sum("departed").alias("departures"), F.sum(1 - F.col("departed")).alias("arrivals"))
    )
    so_far = Window.partitionBy("station_id").orderBy("day")  # one row per day by now
    return daily.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def station_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return station_balance(files.table(spark, root, "bike_trips"))
