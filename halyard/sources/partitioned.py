"""Range-partitioned Parquet tables.

A row is filed under the first bound strictly greater than its date, named
``p01``, ``p02``...; the folders are Parquet partitions (``range_part=p07``),
so a reader that also filters on ``range_part`` reads only the matching
folders.  :func:`pruned_read` derives that filter from a date range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def part_names(n: int) -> list[str]:
    return [f"p{i:02d}" for i in range(1, n + 1)]


def range_part(c: Column, bounds: Sequence[dt.date], catch_all: bool = True) -> Column:
    """Name of the first bound strictly greater than ``c``.

    NULL goes to the first range (a database files NULL lowest).  Beyond the
    last bound the row goes to a catch-all range ``p<len+1>`` when
    ``catch_all``, else the expression raises an error.
    """
    names = part_names(len(bounds) + 1)
    expr = F.when(c.isNull(), F.lit(names[0]))
    for b, name in zip(bounds, names):
        expr = expr.when(c < F.lit(b), F.lit(name))
    if catch_all:
        return expr.otherwise(F.lit(names[len(bounds)]))
    return expr.otherwise(F.raise_error(F.concat(F.lit("value beyond the last range bound: "), c.cast("string"))))


def yearly_bounds(first_year: int, last_year: int, month: int = 12, day: int = 31) -> list[dt.date]:
    return [dt.date(y, month, day) for y in range(first_year, last_year + 1)]


def monthly_bounds(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def write_range_partitioned(df: DataFrame, path: str, date_col: str, bounds: Sequence[dt.date],
                            catch_all: bool = True) -> DataFrame:
    """Add ``range_part`` and overwrite ``path`` partitioned by it; return the tagged rows.

    Rows are range-partitioned on (range, date) before the write: each task
    writes few folders, a large range is spread over several tasks instead of
    one, and files get tight min/max date statistics.
    """
    tagged = df.withColumn("range_part", range_part(F.col(date_col), bounds, catch_all))
    (
        tagged.repartitionByRange("range_part", date_col)
        .sortWithinPartitions("range_part", date_col)
        .write.mode("overwrite")
        .partitionBy("range_part")
        .parquet(path)
    )
    return tagged


def parts_for_dates(bounds: Sequence[dt.date], lo: dt.date | None, hi: dt.date | None) -> list[str]:
    """Ranges that can hold dates in ``[lo, hi]`` (either end open when None)."""
    names = part_names(len(bounds) + 1)
    keep = []
    for i, name in enumerate(names):
        start = bounds[i - 1] if i > 0 else None  # range i holds [bounds[i-1], bounds[i])
        end = bounds[i] if i < len(bounds) else None
        if hi is not None and start is not None and start > hi:
            continue
        if lo is not None and end is not None and end <= lo:
            continue
        keep.append(name)
    return keep


def pruned_read(spark: SparkSession, path: str, date_col: str, bounds: Sequence[dt.date],
                lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Rows with ``lo <= date <= hi``, reading only the range folders that can hold them."""
    df = spark.read.parquet(path).where(F.col("range_part").isin(parts_for_dates(bounds, lo, hi)))
    if lo is not None:
        df = df.where(F.col(date_col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(date_col) <= F.lit(hi))
    return df
