"""HR load verification: digests per key range, fingerprints per table, and manifests.

The chained digest of a key range hashes its rows in key order, each step with
the digest so far (:func:`range_checksum`); ranges run in parallel and a
difference is located.  Fingerprints (:func:`table_fingerprints`) do not depend
on row order, so copies can be compared however they are stored;
:func:`reconcile_fingerprints` compares them with an expected manifest.  A kept
manifest with fingerprints per key range leads :func:`load_differences` to the
rows that changed since an earlier load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.operators.checksum import chained_digest, fingerprint, row_text
from halyard.operators.range_tree import TOP, differing_ranges, range_of, range_tree
from halyard.sources import files

HR_TABLES = ["employees", "departments", "dept_manager", "dept_emp", "titles", "salaries"]

# Per table: (sort key, hashed columns in hashing order) of the chained digest.
CHAIN_SPECS: dict[str, tuple[list[str], list[str]]] = {
    "employees": (["emp_no"], ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]),
    "departments": (["dept_no"], ["dept_no", "dept_name"]),
    "dept_manager": (["dept_no", "emp_no"], ["dept_no", "emp_no", "from_date", "to_date"]),
    "dept_emp": (["dept_no", "emp_no"], ["dept_no", "emp_no", "from_date", "to_date"]),
    "titles": (["emp_no", "title", "from_date"], ["emp_no", "title", "from_date", "to_date"]),
    "salaries": (["emp_no", "from_date", "to_date"], ["emp_no", "salary", "from_date", "to_date"]),
}

# Per table: columns in schema order, for the order-independent fingerprint.
FINGERPRINT_COLUMNS: dict[str, list[str]] = {
    "employees": ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"],
    "departments": ["dept_no", "dept_name"],
    "dept_manager": ["emp_no", "dept_no", "from_date", "to_date"],
    "dept_emp": ["emp_no", "dept_no", "from_date", "to_date"],
    "titles": ["emp_no", "title", "from_date", "to_date"],
    "salaries": ["emp_no", "salary", "from_date", "to_date"],
}

def _duck_chain(table: str, algo: str, where: str = "") -> str:
    order, cols = CHAIN_SPECS[table]
    tie = [c for c in cols if c not in order]
    keys = ", ".join(f"{c} NULLS FIRST" for c in [*order, *tie])
    texts = ", ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    text = f"CASE WHEN coalesce({texts}) IS NOT NULL THEN concat_ws('#', {texts}) END"
    return f"coalesce(list_reduce(list({text} ORDER BY {keys}), lambda a, x: {algo}(concat_ws('#', a, x)), ''), '')"


def range_checksum_sql(table: str = "salaries", algo: str = "md5", width: int = 100_000) -> str:
    """Reference SQL (DuckDB) for :func:`range_checksum`."""
    return f"""
    SELECT '{table}' AS table_name, CAST(floor(emp_no / {width}) AS BIGINT) AS bucket, count(*) AS records,
           {_duck_chain(table, algo)} AS crc_{algo}
    FROM {table} GROUP BY 2
    """


def table_fingerprints_sql() -> str:
    """Reference SQL (DuckDB) for :func:`table_fingerprints`."""
    parts = []
    for t in HR_TABLES:
        text = "concat_ws('#', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in FINGERPRINT_COLUMNS[t]) + ")"
        parts.append(
            f"SELECT '{t}' AS table_name, count(*) AS records, "
            f"CAST(coalesce(sum(CAST(('0x' || substr(md5({text}), 1, 15)) AS BIGINT)::HUGEINT), 0) AS DECIMAL(38,0)) "
            f"AS fingerprint FROM {t}"
        )
    return "\nUNION ALL\n".join(parts)


def range_checksum(df: DataFrame, table: str, algo: str = "md5", width: int = 100_000) -> DataFrame:
    """Row count and chained digest per emp_no range ``floor(emp_no / width)``."""
    order, cols = CHAIN_SPECS[table]
    out = chained_digest(df, F.floor(F.col("emp_no") / F.lit(width)), order, cols, [algo])
    return out.select(
        F.lit(table).alias("table_name"), F.col("__g").alias("bucket"), "records", F.col(algo).alias(f"crc_{algo}")
    )


def table_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """records and order-independent fingerprint per table, one aggregation each."""
    parts = [
        fingerprint(df, FINGERPRINT_COLUMNS[name]).select(F.lit(name).alias("table_name"), "records", "fingerprint")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_fingerprints(found: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare two manifests (table_name, records, fingerprint), one row per table in either.

    A value that only one side has does not match.
    """
    both = found.toDF("table_name", "found_records", "found_fingerprint").join(
        expected.toDF("table_name", "expected_records", "expected_fingerprint"), "table_name", "full")

    def match(value: str) -> Column:
        equal = F.col(f"expected_{value}") == F.col(f"found_{value}")
        return F.when(equal, "OK").otherwise("DIFFERS").alias(f"{value}_match")

    return both.select("table_name", "expected_records", "found_records", "expected_fingerprint", "found_fingerprint",
                       match("records"), match("fingerprint"))


def verdict(compared: DataFrame) -> DataFrame:
    """One row over all compared tables: ``records`` and ``fingerprints``, each OK or FAIL."""

    def overall(match: str) -> Column:
        return F.when(F.count_if(F.col(match) != "OK") == 0, "OK").otherwise("FAIL")

    return compared.agg(overall("records_match").alias("records"), overall("fingerprint_match").alias("fingerprints"))


def load_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts and fingerprints of every table and of its key ranges (table_name, level, part, records, fingerprint)."""
    return reduce(DataFrame.union, (
        range_tree(df, FINGERPRINT_COLUMNS[name], _range_key(name)).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()))


def _range_key(table: str) -> Column:
    """Ranges are over employee numbers; departments have none and are spread by a hash."""
    return F.crc32(F.col("dept_no").cast("binary")) if table == "departments" else F.col("emp_no")


def keep_manifest(manifest: DataFrame, table: str) -> None:
    """Keep a manifest as a managed table, to compare later loads with it."""
    manifest.write.mode("overwrite").partitionBy("level").saveAsTable(table)


def compare_manifests(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Whether counts and contents of each table agree, as :func:`reconcile_fingerprints` tells it."""
    whole = [m.where(F.col("level") == TOP).select("table_name", "records", "fingerprint") for m in (later, earlier)]
    return reconcile_fingerprints(*whole)


def load_differences(earlier: dict[str, DataFrame], later: dict[str, DataFrame], kept: DataFrame, found: DataFrame) -> DataFrame:
    """Rows that occur more often in one load than in the other, with their number in each.

    ``kept`` and ``found`` are the loads' manifests; only rows in key ranges
    whose fingerprints differ are compared.  Needs a checkpoint folder.
    """
    ranges = differing_ranges(kept, found)
    rows = [
        df.select(F.lit(name).alias("table_name"), range_of(_range_key(name)).alias("part"), row_text(FINGERPRINT_COLUMNS[name]).alias("row_text"),
                  F.lit(side).alias("side"))
        for side, tables in enumerate((earlier, later)) for name, df in tables.items()
    ]
    counted = [F.count_if(F.col("side") == side).alias(name) for side, name in enumerate(("earlier_rows", "later_rows"))]
    return (
        reduce(DataFrame.union, rows).join(ranges, ["table_name", "part"], "left_semi")
        .groupBy("table_name", "row_text").agg(*counted).where("earlier_rows != later_rows")
    )


def hr_tables(spark: SparkSession, root: str, names: Sequence[str] = HR_TABLES) -> dict[str, DataFrame]:
    return {n: files.table(spark, root, n) for n in names}


def hr_range_checksum_md5_job(spark: SparkSession, root: str, table: str = "salaries", width: int = 100_000) -> DataFrame:
    return range_checksum(files.table(spark, root, table), table, "md5", width)


def hr_range_checksum_sha1_job(spark: SparkSession, root: str, table: str = "salaries", width: int = 100_000) -> DataFrame:
    return range_checksum(files.table(spark, root, table), table, "sha1", width)


def hr_table_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    return table_fingerprints(hr_tables(spark, root))


# Reference SQL (DuckDB) with the default parameters.
HR_RANGE_CHECKSUM_MD5_SQL = range_checksum_sql("salaries", "md5")
HR_RANGE_CHECKSUM_SHA1_SQL = range_checksum_sql("salaries", "sha1")
HR_TABLE_FINGERPRINTS_SQL = table_fingerprints_sql()
