"""Date parsing and date-range predicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = "MM/dd/yyyy") -> Column:
    """Text to timestamp; text that does not match ``fmt`` gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_yearless_date(c: Column | str, year: int = 1970, fmt: str = "MMddHHmm") -> Column:
    """``MMddHHmm`` text to a date in ``year``, dropping the time of day.

    The year is prefixed before parsing, so a day that does not exist in that
    year (29 February in 1970) gives NULL instead of an error.
    """
    return F.to_date(F.try_to_timestamp(F.concat(F.lit(f"{year:04d}"), _col(c)), F.lit("yyyy" + fmt)))


def in_year(c: Column, year: int) -> Column:
    """``c`` (a date or timestamp) falls in calendar ``year``.

    Written as a half-open range rather than ``year(c) = y`` so that, on a
    stored date column, the bounds can be pushed to the Parquet scan.
    """
    lo = dt.date(year, 1, 1)
    hi = dt.date(year + 1, 1, 1)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def whole_integer(c: Column | str) -> Column:
    """The text as a bigint when the whole text is an integer, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def previous_month_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month before ``as_of``'s month."""
    first_this = as_of.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev
