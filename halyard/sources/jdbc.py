"""Relational databases over JDBC.

Connection details are passed in as :class:`JdbcSettings` (built by the caller
from its own configuration or secret store); nothing is hard-coded.

* :func:`read_table` reads a whole table, in parallel when given a numeric
  partition column and its bounds (otherwise one task reads everything).
* :func:`read_subquery` wraps SQL as a derived table, so sorting and limiting
  run in the database and only the result crosses the network.
* :func:`read_query` reads the result of a query (no parallel read).
* :func:`write_table` replaces or appends a table with batched inserts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str = "spark.halyard.jdbc.") -> "JdbcSettings":
        """Settings from session configuration (``<prefix>url``, ``user``, ``password``, ``driver``),
        so credentials come from the cluster's configuration or secret handling."""

        def get(key: str) -> str | None:
            return spark.conf.get(prefix + key, None)

        url = get("url")
        if not url:
            raise ValueError(f"no JDBC url configured under {prefix}url")
        return cls(url=url, user=get("user"), password=get("password"), driver=get("driver"))

    def as_options(self) -> dict[str, str]:
        out = {"url": self.url, **self.options}
        if self.user is not None:
            out["user"] = self.user
        if self.password is not None:
            out["password"] = self.password
        if self.driver is not None:
            out["driver"] = self.driver
        return out


def read_table(
    spark: SparkSession,
    settings: JdbcSettings,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A whole remote table; range-split on ``partition_column`` when given.

    Without bounds, the column's minimum and maximum are first read from the
    database (one small remote aggregate), so the parallel read covers the
    whole key range whatever the data holds.
    """
    reader = spark.read.format("jdbc").options(**settings.as_options()).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column is not None and (lower_bound is None or upper_bound is None):
        lo_hi = read_query(
            spark, settings, f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}"
        ).first()
        if lo_hi is None or lo_hi["lo"] is None:
            partition_column = None
        else:
            lower_bound, upper_bound = int(lo_hi["lo"]), int(lo_hi["hi"]) + 1
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def read_subquery(spark: SparkSession, settings: JdbcSettings, sql: str, alias: str = "t") -> DataFrame:
    """The rows of ``sql`` run as a derived table in the database."""
    return (
        spark.read.format("jdbc").options(**settings.as_options()).option("dbtable", f"({sql}) {alias}").load()
    )


def read_query(spark: SparkSession, settings: JdbcSettings, sql: str) -> DataFrame:
    """The rows of ``sql``, read through the ``query`` option."""
    return spark.read.format("jdbc").options(**settings.as_options()).option("query", sql).load()


def write_table(df: DataFrame, settings: JdbcSettings, table: str, mode: str = "overwrite",
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Replace (or append to) a remote table with batched inserts."""
    writer = df.write.format("jdbc").options(**settings.as_options()).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size)).mode(mode)
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.save()
