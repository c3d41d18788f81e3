"""IoT device readings: battery alerts and per-country sensor statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.sources import files

# Reference SQL (DuckDB dialect) over a view named iot_readings.
IOT_LOW_BATTERY_SQL = """
SELECT device_name, battery_level FROM iot_readings WHERE battery_level < 2
"""

IOT_CO2_BY_COUNTRY_SQL = """
SELECT cn, avg(c02_level) AS avg_co2 FROM iot_readings
GROUP BY cn ORDER BY avg_co2 DESC NULLS LAST, cn ASC NULLS FIRST
"""

IOT_SENSOR_RANGES_SQL = """
SELECT min(temp) AS min_temperature, max(temp) AS max_temperature,
       min(battery_level) AS min_batteryLevel, max(battery_level) AS max_batteryLevel,
       min(c02_level) AS min_co2, max(c02_level) AS max_co2,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity
FROM iot_readings
"""

IOT_COUNTRY_PROFILE_SQL = """
SELECT cn, avg(temp) AS avg_temperature, avg(c02_level) AS avg_co2_level,
       avg(humidity) AS avg_humidity
FROM iot_readings
GROUP BY cn ORDER BY avg_temperature DESC NULLS LAST, cn ASC NULLS FIRST
"""


def load_readings(spark: SparkSession, json_path: str, verbose: bool = True) -> DataFrame:
    """Read JSON-lines readings with inferred types and print the schema."""
    readings = files.json_lines(spark, json_path)
    if verbose:
        readings.printSchema()
    return readings


def iot_low_battery(readings: DataFrame, below: int = 2) -> DataFrame:
    """One row per reading whose battery level is strictly under ``below``."""
    return readings.where(F.col("battery_level") < F.lit(below)).select("device_name", "battery_level")


def iot_co2_by_country(readings: DataFrame) -> DataFrame:
    """Mean CO2 per country, highest first (ties by country name)."""
    return (
        readings.groupBy("cn")
        .agg(F.avg("c02_level").alias("avg_co2"))
        .orderBy(F.desc_nulls_last("avg_co2"), F.asc_nulls_first("cn"))
    )


def iot_sensor_ranges(readings: DataFrame) -> DataFrame:
    """One row: minimum and maximum of temperature, battery, CO2 and humidity, in one pass."""
    return readings.agg(
        F.min("temp").alias("min_temperature"),
        F.max("temp").alias("max_temperature"),
        F.min("battery_level").alias("min_batteryLevel"),
        F.max("battery_level").alias("max_batteryLevel"),
        F.min("c02_level").alias("min_co2"),
        F.max("c02_level").alias("max_co2"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
    )


def iot_country_profile(readings: DataFrame) -> DataFrame:
    """Mean temperature, CO2 and humidity per country, hottest first.

    Temperatures are averaged as read, whatever their scale.
    """
    return (
        readings.groupBy("cn")
        .agg(
            F.avg("temp").alias("avg_temperature"),
            F.avg("c02_level").alias("avg_co2_level"),
            F.avg("humidity").alias("avg_humidity"),
        )
        .orderBy(F.desc_nulls_last("avg_temperature"), F.asc_nulls_first("cn"))
    )


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return files.table(spark, root, "iot_readings")


def iot_low_battery_job(spark: SparkSession, root: str, below: int = 2) -> DataFrame:
    return iot_low_battery(_readings(spark, root), below)


def iot_co2_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    return iot_co2_by_country(_readings(spark, root))


def iot_sensor_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    return iot_sensor_ranges(_readings(spark, root))


def iot_country_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return iot_country_profile(_readings(spark, root))

# Reference SQL for the JSON load: the delivered readings.
IOT_READINGS_LOAD_SQL = """
SELECT * FROM iot_readings
"""


def celsius(temp: str = "temp", scale: str = "scale"):
    """Temperature in Celsius: Fahrenheit readings converted, others taken as Celsius."""
    t = F.col(temp).cast("double")
    return F.when(F.col(scale) == "Fahrenheit", (t - 32.0) * 5.0 / 9.0).otherwise(t)


def iot_country_profile_celsius(readings: DataFrame) -> DataFrame:
    """Mean temperature (in Celsius), CO2 and humidity per country, hottest first.

    Unlike :func:`iot_country_profile`, readings reported in Fahrenheit are
    converted before averaging, so countries with such devices are not
    ranked hotter than they are.
    """
    return (
        readings.groupBy("cn")
        .agg(
            F.avg(celsius()).alias("avg_temperature_c"),
            F.avg("c02_level").alias("avg_co2_level"),
            F.avg("humidity").alias("avg_humidity"),
        )
        .orderBy(F.desc_nulls_last("avg_temperature_c"), F.asc_nulls_first("cn"))
    )


def iot_country_profile_celsius_job(spark: SparkSession, root: str) -> DataFrame:
    return iot_country_profile_celsius(_readings(spark, root))


# Reference SQL (DuckDB) for the Celsius profile.
IOT_COUNTRY_PROFILE_CELSIUS_SQL = """
SELECT cn,
       avg(CASE WHEN scale = 'Fahrenheit' THEN (CAST("temp" AS DOUBLE) - 32.0) * 5.0 / 9.0
                ELSE CAST("temp" AS DOUBLE) END) AS avg_temperature_c,
       avg(c02_level) AS avg_co2_level, avg(humidity) AS avg_humidity
FROM iot_readings
GROUP BY cn ORDER BY avg_temperature_c DESC NULLS LAST, cn ASC NULLS FIRST
"""
