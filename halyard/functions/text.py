"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize_first(c: Column) -> Column:
    """Upper-case the first character and lower-case the rest.

    Unlike ``initcap``, only the first character of the whole field is raised:
    ``MARY ANN`` becomes ``Mary ann``.
    """
    return F.concat(F.upper(c.substr(F.lit(1), F.lit(1))), F.lower(c.substr(F.lit(2), F.length(c))))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)
