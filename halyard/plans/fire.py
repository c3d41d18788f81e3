"""Fire-department dispatches: loading and yearly call statistics.

One row is one unit sent to a call, so every count below counts unit rows, and
repeated rows count each time.  A row is in a year when its ``CallDate``
(``MM/dd/yyyy`` text, or a timestamp once loaded) falls in that calendar year;
a date that does not parse is in no year.

The year test is a half-open timestamp range.  On the Parquet copy written by
:func:`load_fire_calls` the CallDate is a stored timestamp, so the range is
pushed to the scan and row groups outside the year are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions.dates import in_year, parse_timestamp
from halyard.sources import files
from halyard.sources.schemas import FIRE_CALLS_SCHEMA

# Reference SQL, DuckDB dialect, over a view named fire_calls whose CallDate is
# MM/dd/yyyy text.  Each statement uses the default parameters.
_FIRE_2018 = "year(try_strptime(CallDate, '%m/%d/%Y')) = 2018"

FIRE_CALL_TYPES_SQL = f"""
SELECT DISTINCT CallType FROM fire_calls WHERE {_FIRE_2018}
"""

FIRE_BUSIEST_MONTHS_SQL = f"""
SELECT CAST(month(try_strptime(CallDate, '%m/%d/%Y')) AS INTEGER) AS CallMonth,
       count(CallNumber) AS CountOfCallNumber
FROM fire_calls WHERE {_FIRE_2018}
GROUP BY 1 ORDER BY CountOfCallNumber DESC, CallMonth LIMIT 5
"""

FIRE_BUSIEST_NEIGHBORHOODS_SQL = f"""
SELECT Neighborhood, count(*) AS calls
FROM fire_calls WHERE {_FIRE_2018} AND Neighborhood IS NOT NULL
GROUP BY 1 ORDER BY calls DESC, Neighborhood LIMIT 20
"""

FIRE_RESPONSE_DELAY_SQL = f"""
SELECT Neighborhood, avg(Delay) AS avg_delay
FROM fire_calls WHERE {_FIRE_2018} AND Neighborhood IS NOT NULL
GROUP BY 1 ORDER BY avg_delay ASC NULLS FIRST, Neighborhood LIMIT 15
"""

FIRE_WORST_RESPONSE_DELAY_SQL = f"""
SELECT Neighborhood, avg(Delay) AS avg_delay
FROM fire_calls WHERE {_FIRE_2018} AND Neighborhood IS NOT NULL
GROUP BY 1 ORDER BY avg_delay DESC NULLS LAST, Neighborhood LIMIT 15
"""

FIRE_BUSIEST_WEEKS_SQL = f"""
SELECT CAST(weekofyear(try_strptime(CallDate, '%m/%d/%Y')) AS INTEGER) AS Week_Of_the_Year,
       count(CallNumber) AS calls
FROM fire_calls WHERE {_FIRE_2018}
GROUP BY 1 ORDER BY calls DESC, Week_Of_the_Year LIMIT 15
"""

FIRE_NEIGHBORHOOD_ZIP_COUNTS_SQL = """
SELECT Neighborhood, Zipcode, count(*) AS NumberOfCalls
FROM fire_calls WHERE Neighborhood IS NOT NULL
GROUP BY 1, 2 ORDER BY NumberOfCalls, Neighborhood, Zipcode NULLS FIRST LIMIT 15
"""


def call_time(calls: DataFrame) -> Column:
    """CallDate as a timestamp, whether it is stored as text or already parsed."""
    if isinstance(calls.schema["CallDate"].dataType, T.StringType):
        return parse_timestamp("CallDate", "MM/dd/yyyy")
    return F.col("CallDate")


def with_parsed_call_date(calls: DataFrame) -> DataFrame:
    """Replace the MM/dd/yyyy CallDate text by the timestamp at midnight (NULL if invalid)."""
    return calls.withColumn("CallDate", call_time(calls))


def load_fire_calls(spark: SparkSession, csv_path: str, parquet_path: str) -> DataFrame:
    """Read the 28-column CSV, parse CallDate, write Parquet and read it back.

    The CSV is parsed once, straight into the Parquet copy.  The copy that is
    read back is cached, since the yearly queries all start from it; it is the
    typed, columnar form later jobs should read (CallDate statistics let a
    year filter skip row groups).  The caller releases the cache with ``unpersist``.
    """
    files.write_parquet(with_parsed_call_date(files.csv_declared(spark, csv_path, FIRE_CALLS_SCHEMA)), parquet_path)
    return files.parquet(spark, parquet_path).cache()


def calls_in_year(calls: DataFrame, year: int) -> DataFrame:
    """Rows whose call date falls in ``year``.

    On MM/dd/yyyy text a cheap suffix test runs first, so only rows that can
    be in the year are parsed; on a stored timestamp the range reaches the scan.
    """
    if isinstance(calls.schema["CallDate"].dataType, T.StringType):
        calls = calls.where(F.col("CallDate").endswith(f"/{year:04d}"))
    return calls.where(in_year(call_time(calls), year))


def fire_call_types(calls: DataFrame, year: int = 2018, distinct: bool = True) -> DataFrame:
    """The call types recorded in ``year`` (exact text; NULL is one value).

    ``distinct=False`` keeps one row per dispatch, as a plain projection would.
    """
    out = calls_in_year(calls, year).select("CallType")
    return out.distinct() if distinct else out


def fire_busiest_months(calls: DataFrame, year: int = 2018, k: int = 5) -> DataFrame:
    """The ``k`` months of ``year`` with most dispatch rows; ties to the lower month."""
    return (
        calls_in_year(calls, year)
        .groupBy(F.month(call_time(calls)).alias("CallMonth"))
        .agg(F.count("CallNumber").alias("CountOfCallNumber"))
        .orderBy(F.desc("CountOfCallNumber"), F.asc("CallMonth"))
        .limit(k)
    )


def fire_busiest_neighborhoods(calls: DataFrame, year: int = 2018, k: int = 20) -> DataFrame:
    """The ``k`` neighbourhoods of ``year`` with most dispatch rows (NULL left out)."""
    return (
        calls_in_year(calls, year)
        .where(F.col("Neighborhood").isNotNull())
        .groupBy("Neighborhood")
        .agg(F.count(F.lit(1)).alias("calls"))
        .orderBy(F.desc("calls"), F.asc("Neighborhood"))
        .limit(k)
    )


def fire_response_delay(calls: DataFrame, year: int = 2018, k: int = 15, worst_first: bool = False) -> DataFrame:
    """Neighbourhoods by mean Delay in ``year``.

    ``worst_first=False`` is the report's ascending order
    (the lowest delays first, NULL first); ``worst_first=True`` gives the
    highest delays first, NULL last.
    """
    order = F.desc_nulls_last("avg_delay") if worst_first else F.asc_nulls_first("avg_delay")
    return (
        calls_in_year(calls, year)
        .where(F.col("Neighborhood").isNotNull())
        .groupBy("Neighborhood")
        .agg(F.avg("Delay").alias("avg_delay"))
        .orderBy(order, F.asc("Neighborhood"))
        .limit(k)
    )


def fire_busiest_weeks(calls: DataFrame, year: int = 2018, k: int = 15, iso_year: bool = False) -> DataFrame:
    """The ``k`` ISO weeks with most dispatch rows.

    By default rows are chosen by calendar year, so 31 December can count in
    week 1; ``iso_year=True`` chooses rows by ISO week-numbering year instead.
    """
    ts = call_time(calls)
    rows = calls.where(F.extract(F.lit("YEAROFWEEK"), ts) == year) if iso_year else calls_in_year(calls, year)
    return (
        rows.groupBy(F.weekofyear(ts).alias("Week_Of_the_Year"))
        .agg(F.count("CallNumber").alias("calls"))
        .orderBy(F.desc("calls"), F.asc("Week_Of_the_Year"))
        .limit(k)
    )


def fire_neighborhood_zip_counts(calls: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` rarest (Neighborhood, Zipcode) pairs over all years; counts only."""
    return (
        calls.where(F.col("Neighborhood").isNotNull())
        .groupBy("Neighborhood", "Zipcode")
        .agg(F.count(F.lit(1)).alias("NumberOfCalls"))
        .orderBy(F.asc("NumberOfCalls"), F.asc("Neighborhood"), F.asc_nulls_first("Zipcode"))
        .limit(k)
    )


def response_delay_percentiles(calls: DataFrame) -> DataFrame:
    """Exact median and 90th-percentile delay per neighbourhood and calendar year.

    Spark's ``percentile`` combines counts of distinct values before the
    shuffle, so a busy neighbourhood does not send its rows to one task.
    """
    delay = F.col("Delay").cast("double")
    return (
        calls.where(F.col("Neighborhood").isNotNull() & call_time(calls).isNotNull())
        .groupBy("Neighborhood", F.year(call_time(calls)).alias("year"))
        .agg(F.percentile(delay, 0.5).alias("median_delay"), F.percentile(delay, 0.9).alias("p90_delay"))
    )


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return files.table(spark, root, "fire_calls")


def fire_call_types_job(spark: SparkSession, root: str, year: int = 2018) -> DataFrame:
    return fire_call_types(_calls(spark, root), year)


def fire_busiest_months_job(spark: SparkSession, root: str, year: int = 2018, k: int = 5) -> DataFrame:
    return fire_busiest_months(_calls(spark, root), year, k)


def fire_busiest_neighborhoods_job(spark: SparkSession, root: str, year: int = 2018, k: int = 20) -> DataFrame:
    return fire_busiest_neighborhoods(_calls(spark, root), year, k)


def fire_response_delay_job(spark: SparkSession, root: str, year: int = 2018, k: int = 15) -> DataFrame:
    return fire_response_delay(_calls(spark, root), year, k, worst_first=False)


def fire_worst_response_delay_job(spark: SparkSession, root: str, year: int = 2018, k: int = 15) -> DataFrame:
    return fire_response_delay(_calls(spark, root), year, k, worst_first=True)


def fire_busiest_weeks_job(spark: SparkSession, root: str, year: int = 2018, k: int = 15) -> DataFrame:
    return fire_busiest_weeks(_calls(spark, root), year, k)


def fire_neighborhood_zip_counts_job(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    return fire_neighborhood_zip_counts(_calls(spark, root), k)

# Reference SQL for the load: the delivered rows with CallDate as a timestamp.
FIRE_CALLS_LOAD_SQL = """
SELECT * REPLACE (CAST(try_strptime(CallDate, '%m/%d/%Y') AS TIMESTAMP) AS CallDate) FROM fire_calls
"""


def response_delay_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return response_delay_percentiles(_calls(spark, root))


# ---------------------------------------------------------------- delays over time

SKETCH_SIZE = 2000  # keeps the share of smaller delays right within 0.005


def daily_delays(calls: DataFrame) -> DataFrame:
    """One summary per neighbourhood and day: the number of delays and a mergeable sketch of them."""
    day = F.to_date(parse_timestamp("CallDate")).alias("day")
    return (
        calls.where("Neighborhood IS NOT NULL AND Delay IS NOT NULL AND NOT isnan(Delay)").select("Neighborhood", day, "Delay").where("day IS NOT NULL")
        .groupBy("Neighborhood", "day").agg(F.count("*").alias("delays"), F.kll_sketch_agg_float("Delay", SKETCH_SIZE).alias("sketch"))
    )


def delay_trend(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Median and 90th percentile of the delays in the ``days`` days up to each day that has a summary.

    Only the summaries of :func:`daily_delays` are read.  The result is within
    0.01 of the right share of smaller delays.
    """
    asked = summaries.select("Neighborhood", "day")
    periods = summaries.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1)))).join(asked, ["Neighborhood", "day"], "left_semi")
    merged = periods.groupBy("Neighborhood", "day").agg(F.sum("delays").alias("delays"), F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch"))
    at = {name: F.kll_sketch_get_quantile_float("sketch", F.lit(share)).alias(name) for name, share in (("median_delay", 0.5), ("p90_delay", 0.9))}
    return merged.select("Neighborhood", "day", "delays", *at.values())


def delay_trend_job(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the daily summaries of ``fire_calls`` at ``path`` and answer from them."""
    files.write_parquet(daily_delays(files.table(spark, root, "fire_calls")), path)
    return delay_trend(files.parquet(spark, path))
