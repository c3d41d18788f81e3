"""Constraint audits: duplicate keys, dangling references and column rules.

Each audit is a set-based job over a whole table that returns the violations,
replacing checks a database would apply row by row on insert.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"


def value_text(c: Column) -> Column:
    """A value as text: dates yyyy-MM-dd, integers in decimal, text as stored, NULL as ``\\N``."""
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def audit_unique(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (exact repeated rows count as duplicates).

    Output: table_name, key_columns, key_value (values joined with ``|``), rows.
    Counting is a partial aggregation, so a hot key is reduced before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.concat_ws("|", *[value_text(F.col(k)) for k in keys]).alias("key_value"),
            "rows",
        )
    )


def audit_foreign_key(child: DataFrame, table_name: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values that match no parent value, with the number of child rows holding each.

    The child column is aggregated to distinct values first, so the anti-join
    only sees one row per value however many rows share it.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return values.join(parents, on=column, how="left_anti").select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("missing_value"),
        "rows",
    )


@dataclass(frozen=True)
class Rule:
    """A declared column rule.

    kind is one of ``not_null``, ``max_length`` (arg: characters),
    ``unsigned`` (value below 0 breaks it), ``domain`` (arg: allowed values)
    and ``set_members`` (arg: allowed members of an array column).
    ``ignore_case`` compares a domain without case.
    """

    column: str
    kind: str
    arg: object = None
    ignore_case: bool = False

    def broken(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "max_length":
            return F.length(c) > F.lit(int(self.arg))
        if self.kind == "unsigned":
            return c < F.lit(0)
        if self.kind == "domain":
            allowed = list(self.arg)
            if self.ignore_case:
                return ~F.upper(c).isin([a.upper() for a in allowed])
            return ~c.isin(allowed)
        if self.kind == "set_members":
            allowed = F.array(*[F.lit(a) for a in self.arg])
            return F.size(F.array_except(c, allowed)) > 0
        raise ValueError(f"unknown rule kind {self.kind!r}")


def audit_domain(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Violations per rule in one pass over ``df``: one output row per rule, zeros included.

    A NULL breaks only ``not_null`` (the other predicates are NULL there and
    ``count_if`` skips them).
    """
    counts = df.agg(*[F.count_if(r.broken()).alias(f"r{i}") for i, r in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.lit(r.kind).alias("rule"),
                F.col(f"r{i}").cast(T.LongType()).alias("violations"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", "rule", "violations"
    )
