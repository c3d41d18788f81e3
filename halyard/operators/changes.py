"""Apply a log of inserts, updates and deletes to a keyed table, whatever chains the changes form.

An update may give a row a new key, a later one may change it again, and a
deleted key may come back.  Applied one by one, a thousand changes of one row
would take a thousand joins.  Here the changes of all keys are applied together:

1. Along each key, in order, a window finds for every arrival of a row (by
   insert or renaming) the next change that takes it away (a deletion or
   renaming), or else the last update that it gets.
2. Renamed rows form chains from key to key.  Pointer jumping follows them:
   every arrival looks up where its successor got to, which doubles the
   distance each time, so a chain of n renamings takes log2(n) joins.
3. One join carries the outcome to the stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.operators.maintenance import changes_row
from halyard.session import stored


def apply_log(table: DataFrame, log: DataFrame, key: str, columns: Sequence[str], order: Sequence[str], null_safe: bool = False) -> DataFrame:
    """``table`` (``key`` and ``columns``) after all changes in ``log``, taken in the order of ``order``.

    ``log`` holds ``op`` (insert, update or delete) and ``old_<c>`` and ``new_<c>``
    for the key and every column; ``order`` tells all its rows apart.  A change
    whose old key is absent at its turn does nothing, nor does an update that
    :func:`~halyard.operators.maintenance.changes_row` finds to change nothing.
    Needs a checkpoint folder if rows are renamed.
    """
    names = [key, *columns]
    old, new = F.col(f"old_{key}"), F.col(f"new_{key}")
    counted = log.where((F.col("op") != "update") | changes_row(names, null_safe)).select(
        "op", old.alias("old"), F.when(F.col("op") != "delete", new).alias("new"), F.struct(*order).alias("at"), F.struct(*[F.col(f"new_{c}").alias(c) for c in names]).alias("row"))
    leaves: Column = (F.col("op") == "delete") | ~F.col("old").eqNullSafe(F.col("new"))
    departures = counted.where((F.col("op") != "insert") & F.col("old").isNotNull()).select(F.col("old").alias("key"), "at", F.lit(1).alias("out"), leaves.alias("leaves"), "op", "row")
    arrivals = counted.where((F.col("op") == "insert") | (F.col("op") == "update") & leaves).select(F.col("new").alias("key"), "at", F.lit(0).alias("out"), F.lit(False).alias("leaves"), "op", "row")

    # What lies ahead of each arrival: the nearest change that takes the row away, and the last update at its key.
    ahead = Window.partitionBy("key").orderBy(F.desc("at"), "out").rowsBetween(Window.unboundedPreceding, -1)
    step = F.when(F.col("leaves"), F.struct("at", (F.col("op") == "delete").alias("gone")))
    update = F.when((F.col("out") == 1) & ~F.col("leaves"), F.col("row"))
    arrived = (
        departures.union(arrivals)
        .withColumns({"next": F.last(step, ignorenulls=True).over(ahead), "last": F.first(update, ignorenulls=True).over(ahead)}).where("out = 0")
        # A key without a value cannot be found again, so its row stays as it is.
        .select("at", F.when(F.col("key").isNotNull(), F.col("next")).alias("next"),
                F.coalesce(F.when(F.col("key").isNotNull(), F.col("last")), F.col("row")).alias("row"))
    )
    fates = _follow(arrived)
    stored = departures.groupBy("key").agg(
        F.min(step).alias("next"), F.max(F.when(~F.col("leaves"), F.struct("at", "row")))["row"].alias("last"))
    stored = (
        stored.select("key", F.col("next.gone").alias("gone"), F.col("next.at").alias("at"), "last")
        .join(fates.withColumnsRenamed({"row": "moved", "gone": "lost"}), "at", "left")
        .select("key", (F.coalesce("gone", F.lit(False)) | F.coalesce("lost", F.lit(False))).alias("gone"),
                F.when(F.col("at").isNull(), F.col("last")).otherwise(F.col("moved")).alias("row"))
    )
    kept = table.join(stored, table[key] == stored["key"], "left").where(~F.coalesce("gone", F.lit(False))).select(
        *[F.when(F.col("row").isNotNull(), F.col(f"row.{c}")).otherwise(table[c]).cast(table.schema[c].dataType).alias(c) for c in names])
    inserted = counted.where("op = 'insert'").select("at").join(fates, "at").where("NOT gone").select("row.*")
    return kept.union(inserted.select(*names))


def _follow(arrived: DataFrame) -> DataFrame:
    """(at, gone, row) of every arrival at the end of its chain."""
    fates = arrived.select("at", F.when(~F.col("next.gone"), F.col("next.at")).alias("next"), F.coalesce("next.gone", F.lit(False)).alias("gone"), "row")
    while True:
        fates = stored(fates, "changes-followed")
        if fates.where("next IS NOT NULL").isEmpty():
            return fates.drop("next")
        later = fates.select(F.col("at").alias("next"), F.col("next").alias("after"), F.col("gone").alias("lost"), F.col("row").alias("moved"))
        fates = fates.join(later, "next", "left").select(
            "at", F.col("after").alias("next"), F.coalesce("lost", "gone").alias("gone"), F.when(F.col("next").isNull(), F.col("row")).otherwise(F.col("moved")).alias("row"))
