"""Fingerprints of key ranges, summed up to ever wider ranges, to find where two copies of a table differ.

A fingerprint is a sum over rows, so that of a range is the sum of those of its
parts and does not depend on the order of rows.  Two trees are compared from the
top: only parts of ranges that differ are looked at further.  Equal copies cost
one comparison, and a changed row leads to one narrow range of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.operators.checksum import row_hash
from halyard.session import stored

KEYS = 1024  # keys in the narrowest ranges
PARTS = 32  # ranges that make up the next wider one
TOP = 4  # the level above all ranges, which holds the whole table


def range_of(key: Column) -> Column:
    """Number of the narrowest range that holds a whole-number ``key``; rows without one share a range."""
    return F.floor(F.coalesce(key, F.lit(-1)) / KEYS)


def range_tree(rows: DataFrame, columns: Sequence[str], key: Column) -> DataFrame:
    """(level, part, records, fingerprint) of every range of ``rows``, level 0 the narrowest."""
    narrow = rows.groupBy(range_of(key).alias("range")).agg(F.count("*").alias("records"), F.sum(row_hash(columns)).alias("fingerprint"))
    part = F.when(F.col("level") < TOP, F.floor(F.col("range") / F.pow(F.lit(PARTS), "level"))).otherwise(0)
    return (
        narrow.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP)))).groupBy("level", part.alias("part"))
        .agg(F.sum("records").alias("records"), F.sum("fingerprint").cast("decimal(38,0)").alias("fingerprint"))
    )


def differing_ranges(one: DataFrame, other: DataFrame) -> DataFrame:
    """(table_name, part) of the narrowest ranges that differ between two sets of trees with ``table_name``.

    Every level is compared by itself, so it reads no more than the parts of
    ranges that differ.  Needs a checkpoint folder.
    """
    found = None
    for level in range(TOP, -1, -1):
        sides = [tree.where(F.col("level") == level).select("table_name", "part", F.struct("records", "fingerprint").alias(name))
                 for tree, name in ((one, "left"), (other, "right"))]
        both = sides[0].join(sides[1], ["table_name", "part"], "full").where(~F.col("left").eqNullSafe(F.col("right"))).select("table_name", "part")
        if found is not None:
            above = F.floor(F.col("part") / PARTS) if level < TOP - 1 else F.lit(0).cast("long")
            both = both.withColumn("above", above).join(found.withColumnRenamed("part", "above"), ["table_name", "above"], "left_semi").drop("above")
        found = stored(both, "differing-ranges")
        if found.isEmpty():
            break
    return found
