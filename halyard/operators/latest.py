"""One row per key, and rows at their group's extremes.

Both are written so that a key holding a large share of the rows does not land
whole in one task before it is reduced:

* :func:`latest_per_key` ranks with ``row_number() = 1``; Spark places a
  partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
  most one row per key.
* :func:`rows_at_group_max` aggregates the maxima (partial aggregation before
  the shuffle) and semi-joins them back on the key *and* the maxima, so the
  rows of one hot key are spread over partitions by their values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group in ``order``.

    ``order`` must be a total order within a group (add tie-breaking columns),
    so the chosen row does not depend on how the data is partitioned.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Rows whose every column in ``cols`` equals its maximum within the ``keys`` group.

    The maxima are taken independently, so a group can yield zero rows (no row
    holds all maxima at once) or several.
    """
    maxima = df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])
    return df.join(maxima, on=[*keys, *cols], how="left_semi").select(*df.columns)
