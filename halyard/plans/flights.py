"""Flight departures: delay labels, top delays, airport extracts and exports.

The delivered file is all text: ``date`` is ``MMddHHmm`` with no year and
``delay`` is minutes, possibly non-numeric.  The date is read as a day of 1970
(29 February does not exist then and becomes NULL).  ``delay`` counts as a
number only when its whole text is an integer.

Each query is written twice, as DataFrame calls and as SQL text over a named
temporary view, and the two forms give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions.dates import parse_yearless_date, whole_integer
from halyard.sources import files

# Label lists of the delay report: winter months, and the days of the year
# counted as holidays.
WINTER_MONTHS = (12, 1, 2)
HOLIDAY_DAYS_OF_YEAR = (1, 25, 122, 245)

FLIGHT_COLUMNS = ["date", "delay", "distance", "origin", "destination"]
_TIE_COLUMNS = ("date", "distance", "origin", "destination")
_INT_RE = "^[+-]?[0-9]+$"

# Reference SQL (DuckDB dialect) over a view named flight_delays holding the
# raw text columns.
_DUCK_DATE = "CAST(try_strptime('1970' || date, '%Y%m%d%H%M') AS DATE)"
_DUCK_D = f"CASE WHEN regexp_full_match(delay, '[+-]?[0-9]+') THEN TRY_CAST(delay AS BIGINT) END"

FLIGHT_TOP_DELAYS_SQL = f"""
WITH f AS (SELECT {_DUCK_DATE} AS date, delay, distance, origin, destination, {_DUCK_D} AS d
           FROM flight_delays)
SELECT date, delay, distance, origin, destination,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Not Winter' END AS winter_month,
       CASE WHEN dayofyear(date) IN (1, 25, 122, 245) THEN 'Holiday' ELSE 'Not Holiday' END AS holiday
FROM f WHERE d > 0
ORDER BY delay DESC, date NULLS FIRST, distance NULLS FIRST, origin NULLS FIRST,
         destination NULLS FIRST
LIMIT 10
"""

FLIGHT_TOP_DELAYS_NUMERIC_SQL = f"""
WITH f AS (SELECT {_DUCK_DATE} AS date, delay, distance, origin, destination, {_DUCK_D} AS d
           FROM flight_delays)
SELECT date, delay, distance, origin, destination,
       CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Not Winter' END AS winter_month,
       CASE WHEN dayofyear(date) IN (1, 25, 122, 245) THEN 'Holiday' ELSE 'Not Holiday' END AS holiday
FROM f WHERE d > 0
ORDER BY d DESC, date NULLS FIRST, distance NULLS FIRST, origin NULLS FIRST, destination NULLS FIRST
LIMIT 10
"""

FLIGHT_DELAY_BANDS_SQL = f"""
WITH f AS (SELECT {_DUCK_DATE} AS date, delay, distance, origin, destination, {_DUCK_D} AS d
           FROM flight_delays)
SELECT date, delay, distance, origin, destination,
       CASE WHEN d > 360 THEN 'Very Long Delays'
            WHEN d > 120 AND d < 360 THEN 'Long Delays'
            WHEN d > 60 AND d < 120 THEN 'Short Delays'
            WHEN d > 0 AND d < 60 THEN 'Tolerable Delays'
            WHEN d = 0 THEN 'No Delays'
            ELSE 'Early' END AS Flight_Delays
FROM f
"""

FLIGHT_DELAY_BANDS_CLOSED_SQL = f"""
WITH f AS (SELECT {_DUCK_DATE} AS date, delay, distance, origin, destination, {_DUCK_D} AS d
           FROM flight_delays)
SELECT date, delay, distance, origin, destination,
       CASE WHEN d > 360 THEN 'Very Long Delays'
            WHEN d > 120 THEN 'Long Delays'
            WHEN d > 60 THEN 'Short Delays'
            WHEN d > 0 THEN 'Tolerable Delays'
            WHEN d = 0 THEN 'No Delays'
            WHEN d < 0 THEN 'Early' END AS Flight_Delays
FROM f
"""

FLIGHT_ORIGIN_PERIOD_SQL = f"""
WITH f AS (SELECT {_DUCK_DATE} AS date, delay, distance, origin, destination FROM flight_delays)
SELECT * FROM f
WHERE origin = 'ORD' AND month(date) = 3 AND day(date) BETWEEN 1 AND 15
"""

FLIGHT_EXPORT_SQL = f"""
SELECT {_DUCK_DATE} AS date, delay, distance, origin, destination FROM flight_delays
"""

FLIGHT_ORIGIN_EXTRACT_SQL = f"""
SELECT {_DUCK_DATE} AS date, delay, distance, origin, destination FROM flight_delays
WHERE origin = 'ORD'
"""


def parse_flights(raw: DataFrame, year: int = 1970) -> DataFrame:
    """Replace the ``MMddHHmm`` text of ``date`` by a date in ``year``."""
    return raw.select(parse_yearless_date("date", year).alias("date"), *FLIGHT_COLUMNS[1:])


def read_flights_csv(spark: SparkSession, csv_path: str, view: str | None = "us_delay_flights_tbl") -> DataFrame:
    """Read the headed flight CSV as text, parse the date and optionally name it as a view.

    The view's columns are listed from the catalog, as a check that the view
    is registered with the expected columns.
    """
    flights = parse_flights(files.csv_strings(spark, csv_path))
    if view:
        flights.createOrReplaceTempView(view)
        print([c.name for c in spark.catalog.listColumns(view)])
    return flights


def _delay_minutes() -> Column:
    return whole_integer("delay")


def _labels() -> list[Column]:
    return [
        F.when(F.month("date").isin(*WINTER_MONTHS), "Winter").otherwise("Not Winter").alias("winter_month"),
        F.when(F.dayofyear("date").isin(*HOLIDAY_DAYS_OF_YEAR), "Holiday").otherwise("Not Holiday").alias("holiday"),
    ]


def flight_top_delays(flights: DataFrame, k: int = 10, numeric: bool = False) -> DataFrame:
    """The ``k`` flights with the greatest positive delay, labelled winter and holiday.

    ``numeric=False`` orders by the delay text (code points, so ``'99'`` ranks
    above ``'1642'``), the report's long-standing order; ``numeric=True`` orders by
    minutes.  Remaining columns break ties.  Spark keeps a top-``k`` per task
    and merges them, so no full sort happens.
    """
    key = F.desc("d") if numeric else F.desc("delay")
    return (
        flights.withColumn("d", _delay_minutes())
        .where(F.col("d") > 0)
        .orderBy(key, *[F.asc_nulls_first(c) for c in _TIE_COLUMNS])
        .limit(k)
        .select(*FLIGHT_COLUMNS, *_labels())
    )


def flight_top_delays_sql(spark: SparkSession, view: str, k: int = 10, numeric: bool = False) -> DataFrame:
    """SQL form of :func:`flight_top_delays` over the parsed flights named ``view``."""
    key = "d DESC" if numeric else "delay DESC"
    return spark.sql(
        f"""
        SELECT date, delay, distance, origin, destination,
               CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' ELSE 'Not Winter' END AS winter_month,
               CASE WHEN dayofyear(date) IN (1, 25, 122, 245) THEN 'Holiday' ELSE 'Not Holiday' END AS holiday
        FROM (SELECT *, CASE WHEN delay RLIKE '{_INT_RE}' THEN try_cast(delay AS BIGINT) END AS d
              FROM {view})
        WHERE d > 0
        ORDER BY {key}, date ASC NULLS FIRST, distance ASC NULLS FIRST, origin ASC NULLS FIRST,
                 destination ASC NULLS FIRST
        LIMIT {int(k)}
        """
    )


def flight_delay_bands(flights: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Label every flight with its delay band.

    With ``close_gaps=False`` the bands are open at both ends, as in the
    report's definition, so delays of exactly 60, 120 or 360 minutes and unknown
    delays fall through to ``Early``.  ``close_gaps=True`` makes the upper
    bounds inclusive and leaves unknown delays unlabelled.
    """
    d = _delay_minutes()
    if close_gaps:
        band = (
            F.when(d > 360, "Very Long Delays")
            .when(d > 120, "Long Delays")
            .when(d > 60, "Short Delays")
            .when(d > 0, "Tolerable Delays")
            .when(d == 0, "No Delays")
            .when(d < 0, "Early")
        )
    else:
        band = (
            F.when(d > 360, "Very Long Delays")
            .when((d > 120) & (d < 360), "Long Delays")
            .when((d > 60) & (d < 120), "Short Delays")
            .when((d > 0) & (d < 60), "Tolerable Delays")
            .when(d == 0, "No Delays")
            .otherwise("Early")
        )
    return flights.select(*FLIGHT_COLUMNS, band.alias("Flight_Delays"))


def flight_delay_bands_sql(spark: SparkSession, view: str, close_gaps: bool = False) -> DataFrame:
    """SQL form of :func:`flight_delay_bands` over the parsed flights named ``view``."""
    if close_gaps:
        case = """CASE WHEN d > 360 THEN 'Very Long Delays' WHEN d > 120 THEN 'Long Delays'
                       WHEN d > 60 THEN 'Short Delays' WHEN d > 0 THEN 'Tolerable Delays'
                       WHEN d = 0 THEN 'No Delays' WHEN d < 0 THEN 'Early' END"""
    else:
        case = """CASE WHEN d > 360 THEN 'Very Long Delays'
                       WHEN d > 120 AND d < 360 THEN 'Long Delays'
                       WHEN d > 60 AND d < 120 THEN 'Short Delays'
                       WHEN d > 0 AND d < 60 THEN 'Tolerable Delays'
                       WHEN d = 0 THEN 'No Delays' ELSE 'Early' END"""
    return spark.sql(
        f"""
        SELECT date, delay, distance, origin, destination, {case} AS Flight_Delays
        FROM (SELECT *, CASE WHEN delay RLIKE '{_INT_RE}' THEN try_cast(delay AS BIGINT) END AS d
              FROM {view})
        """
    )


def flight_origin_period(flights: DataFrame, origin: str = "ORD", month: int = 3, days: tuple[int, int] = (1, 15)) -> DataFrame:
    """Flights from ``origin`` on days ``days[0]..days[1]`` (inclusive) of ``month``; every match is kept."""
    return flights.where(
        (F.col("origin") == F.lit(origin))
        & (F.month("date") == F.lit(month))
        & F.dayofmonth("date").between(days[0], days[1])
    )


def flight_origin_period_sql(spark: SparkSession, view: str, origin: str = "ORD", month: int = 3, days: tuple[int, int] = (1, 15)) -> DataFrame:
    """SQL form of :func:`flight_origin_period`."""
    return spark.sql(
        f"SELECT * FROM {view} WHERE origin = :origin AND month(date) = :month "
        "AND dayofmonth(date) BETWEEN :lo AND :hi",
        args={"origin": origin, "month": month, "lo": days[0], "hi": days[1]},
    )


def export_flights(flights: DataFrame, json_path: str, json_lz4_path: str, parquet_path: str) -> DataFrame:
    """Write the parsed flights as Parquet, JSON lines and LZ4 JSON lines; return the Parquet copy.

    The text is parsed once: the Parquet copy is written first and both JSON
    copies are written from it.
    """
    spark = flights.sparkSession
    files.write_parquet(flights, parquet_path)
    typed = files.parquet(spark, parquet_path)
    files.write_json(typed, json_path)
    files.write_json(typed, json_lz4_path, compression="lz4")
    return typed


def extract_origin(spark: SparkSession, parquet_in: str, parquet_out: str, origin: str = "ORD") -> DataFrame:
    """Keep one origin of an exported Parquet copy and write every matching row to a new folder.

    The equality on ``origin`` is pushed to the Parquet scan.
    """
    kept = files.parquet(spark, parquet_in).where(F.col("origin") == F.lit(origin))
    files.write_parquet(kept, parquet_out)
    return files.parquet(spark, parquet_out)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_flights(files.table(spark, root, "flight_delays"))


def flight_top_delays_numeric_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return flight_top_delays(_parsed(spark, root), k, numeric=True)


def flight_top_delays_numeric_sql_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    _parsed(spark, root).createOrReplaceTempView("us_delay_flights_tbl")
    return flight_top_delays_sql(spark, "us_delay_flights_tbl", k, numeric=True)


def flight_top_delays_sql_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    _parsed(spark, root).createOrReplaceTempView("us_delay_flights_tbl")
    return flight_top_delays_sql(spark, "us_delay_flights_tbl", k, numeric=False)


def flight_delay_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return flight_delay_bands(_parsed(spark, root), close_gaps=False)


def flight_delay_bands_sql_job(spark: SparkSession, root: str) -> DataFrame:
    _parsed(spark, root).createOrReplaceTempView("us_delay_flights_tbl")
    return flight_delay_bands_sql(spark, "us_delay_flights_tbl", close_gaps=False)


def flight_delay_bands_closed_job(spark: SparkSession, root: str) -> DataFrame:
    return flight_delay_bands(_parsed(spark, root), close_gaps=True)


def flight_origin_period_job(spark: SparkSession, root: str, origin: str = "ORD", month: int = 3,
                             days: tuple[int, int] = (1, 15)) -> DataFrame:
    return flight_origin_period(_parsed(spark, root), origin, month, days)


def flight_origin_period_sql_job(spark: SparkSession, root: str, origin: str = "ORD", month: int = 3,
                                 days: tuple[int, int] = (1, 15)) -> DataFrame:
    _parsed(spark, root).createOrReplaceTempView("us_delay_flights_tbl")
    return flight_origin_period_sql(spark, "us_delay_flights_tbl", origin, month, days)


def flight_export_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Export the parsed flights under ``out_dir`` (json/, json_lz4/, parquet/)."""
    base = out_dir.rstrip("/")
    return export_flights(_parsed(spark, root), f"{base}/json", f"{base}/json_lz4", f"{base}/parquet")


def flight_origin_extract_job(spark: SparkSession, root: str, out_dir: str, origin: str = "ORD") -> DataFrame:
    """Write the parsed flights as Parquet under ``out_dir``, then extract one origin into ``out_dir``/origin."""
    base = out_dir.rstrip("/")
    files.write_parquet(_parsed(spark, root), f"{base}/parquet")
    return extract_origin(spark, f"{base}/parquet", f"{base}/origin", origin)


def route_delays(flights: DataFrame) -> DataFrame:
    """Flights, known and positive delays and mean delay per route, per origin and over all.

    ``flights`` holds the codes and the delay as text.  Totals have NULL in the columns they sum over.
    """
    minutes = whole_integer("delay")
    return (
        flights.rollup("origin", "destination")
        .agg(F.count("*").alias("flights"), F.count(minutes).alias("known"), F.count_if(minutes > 0).alias("delayed"),
             F.avg(minutes).alias("avg_delay"))
    )


def route_delays_job(spark: SparkSession, root: str) -> DataFrame:
    return route_delays(files.table(spark, root, "flight_delays"))
