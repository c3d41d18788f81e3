"""Candy counts: totals per state and colour.

Each input row is one counting session (State, Color, Count).  The totals are a
two-key aggregation: Spark sums partially in every task before the shuffle, so
only one row per (State, Color) and task crosses the network, however skewed the
states are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.sources import files

# Reference SQL for the totals (DuckDB dialect), over a view named candy_counts.
CANDY_TOTALS_SQL = """
SELECT State, Color, CAST(sum("Count") AS BIGINT) AS total
FROM candy_counts
GROUP BY State, Color
ORDER BY total DESC NULLS LAST, State ASC NULLS FIRST, Color ASC NULLS FIRST
"""

# Reference SQL for the totals of one state ('CA').
CANDY_TOTALS_FOR_STATE_SQL = """
SELECT State, Color, CAST(sum("Count") AS BIGINT) AS total
FROM candy_counts
WHERE State = 'CA'
GROUP BY State, Color
ORDER BY total DESC NULLS LAST, Color ASC NULLS FIRST
"""


def candy_totals(candy: DataFrame) -> DataFrame:
    """Sum of Count per (State, Color), largest first.

    Groups are exact (case and spaces count); a NULL key is its own group and a
    group of NULL counts totals NULL.  Ties are broken by State, then Color, so
    the order is total.
    """
    return (
        candy.groupBy("State", "Color")
        .agg(F.sum("Count").cast("bigint").alias("total"))
        .orderBy(F.desc_nulls_last("total"), F.asc_nulls_first("State"), F.asc_nulls_first("Color"))
    )


def candy_totals_for_state(candy: DataFrame, state: str = "CA") -> DataFrame:
    """:func:`candy_totals` for the rows whose State equals ``state`` exactly."""
    return (
        candy.where(F.col("State") == F.lit(state))
        .groupBy("State", "Color")
        .agg(F.sum("Count").cast("bigint").alias("total"))
        .orderBy(F.desc_nulls_last("total"), F.asc_nulls_first("Color"))
    )


def candy_report(spark: SparkSession, csv_path: str, state: str | None = None) -> DataFrame:
    """Read the headed candy CSV (types inferred), total it and print the group count.

    The aggregate is small (one row per state and colour), so it is cached for
    the count and for the caller's action on the returned DataFrame; the caller
    releases it with ``unpersist``.
    """
    candy = files.csv_inferred(spark, csv_path)
    totals = candy_totals(candy) if state is None else candy_totals_for_state(candy, state)
    totals = totals.cache()
    print(f"groups: {totals.count()}")
    return totals


def candy_totals_for_state_job(spark: SparkSession, root: str, state: str = "CA") -> DataFrame:
    """Totals per colour for ``state`` from the ``candy_counts`` table under ``root``."""
    return candy_totals_for_state(files.table(spark, root, "candy_counts"), state)
