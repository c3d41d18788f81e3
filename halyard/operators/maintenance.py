"""Snapshot maintenance: deletes, key changes, defaults and derived-table sync.

A database applies these rules row by row as changes arrive (cascading
foreign keys, triggers, column defaults).  Here each rule is a set-based
transformation from the current snapshot (and a set of changes) to the next
snapshot, to be written to a new location; Parquet folders are not updated in
place.  Change sets are joined, never collected: Spark broadcasts them only
when adaptive execution measures them small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_keys(df: DataFrame, column: str, deleted: DataFrame, deleted_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among the deleted keys (NULL keys are kept)."""
    keys = deleted.select(F.col(deleted_column or column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return df.join(keys, on=column, how="left_anti")


def delete_restrict(
    proposed: DataFrame, key: str, children: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Proposed parent deletions that child rows block.

    ``children`` maps a child table name to (DataFrame, referencing column).
    One row per proposed key and child table holding at least one row with that
    key: ``key``, child_table, child_rows.  Child rows are counted per key
    before the join, so only one row per key meets the proposed set.
    """
    keys = proposed.select(key).where(F.col(key).isNotNull()).distinct()
    parts = []
    for name, (child, column) in children.items():
        counted = child.groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("child_rows"))
        parts.append(
            counted.join(keys, on=key, how="left_semi").select(
                key, F.lit(name).alias("child_table"), "child_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delete_set_null(df: DataFrame, column: str, deleted: DataFrame, deleted_column: str | None = None) -> DataFrame:
    """Every row of ``df``, with ``column`` cleared where it refers to a deleted key."""
    keys = (
        deleted.select(F.col(deleted_column or column).alias("__k"))
        .where(F.col("__k").isNotNull())
        .distinct()
        .withColumn("__gone", F.lit(True))
    )
    joined = df.join(keys, df[column] == keys["__k"], "left")
    return joined.select(
        *[F.when(F.col("__gone"), F.lit(None)).otherwise(df[c]).alias(c) if c == column else df[c] for c in df.columns]
    )


def update_key_cascade(df: DataFrame, column: str, key_map: DataFrame, old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Every row of ``df`` with ``column`` replaced by its new value where ``key_map`` maps it.

    ``key_map`` must hold at most one row per old key.
    """
    m = key_map.select(F.col(old).alias("__old"), F.col(new).alias("__new"))
    joined = df.join(m, df[column] == m["__old"], "left")
    return joined.select(
        *[F.coalesce(F.col("__new"), df[c]).alias(c) if c == column else df[c] for c in df.columns]
    )


def assign_new_ids(new_rows: DataFrame, existing: DataFrame, id_column: str) -> DataFrame:
    """Give each new row a distinct id above every existing id.

    The id is the existing maximum (a scalar subquery) plus one plus
    ``monotonically_increasing_id`` (partition index in the high bits, position
    in the low bits): distinct and computed in every task independently, with
    no single-partition numbering.  Ids are not dense.
    """
    top = existing.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).scalar()
    return new_rows.withColumn(id_column, top + F.lit(1) + F.monotonically_increasing_id())


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column], columns: Sequence[str]) -> DataFrame:
    """Fill the omitted columns with their defaults and return ``columns`` in order."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value)
    return out.select(*columns)


def sync_inserts(derived: DataFrame, inserted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The derived table plus the inserted rows' ``columns``."""
    return derived.unionByName(inserted.select(*columns))


def changes_row(columns: Sequence[str], null_safe: bool = False) -> Column:
    """Whether some of ``columns`` differs between ``old_<c>`` and ``new_<c>``.

    ``null_safe=False`` compares with ``!=``, which is NULL (not true) when
    either side is NULL, so a change to or from NULL alone is missed;
    ``null_safe=True`` treats NULL as a value.
    """

    def differs(c: str) -> Column:
        o, n = F.col(f"old_{c}"), F.col(f"new_{c}")
        return ~o.eqNullSafe(n) if null_safe else F.coalesce(o != n, F.lit(False))

    return reduce(Column.__or__, map(differs, columns))


def sync_updates(
    derived: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Rewrite derived rows from before/after change pairs.

    ``changes`` holds ``old_<c>`` and ``new_<c>`` for the key and every column.
    A change applies when :func:`changes_row` finds a difference; it rewrites the
    derived row found by the old key.
    """
    names = [key, *columns]
    applied = changes.where(changes_row(names, null_safe)).select(
        F.col(f"old_{key}").alias("__old"), *[F.col(f"new_{c}").alias(f"__new_{c}") for c in names],
        F.lit(True).alias("__hit"),
    )
    joined = derived.join(applied, derived[key] == applied["__old"], "left")
    return joined.select(
        *[
            F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(derived[c]).alias(c) if c in names else derived[c]
            for c in derived.columns
        ]
    )


def sync_deletes(derived: DataFrame, deleted: DataFrame, key: str) -> DataFrame:
    """The derived table without rows whose key was deleted."""
    return delete_keys(derived, key, deleted)
