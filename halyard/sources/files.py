"""File readers and writers: CSV, JSON lines and Parquet.

CSV text is kept exactly as written: the readers never trim, and the writers
are told not to trim either (Spark's CSV writer trims by default).  A cell that
does not parse as its declared type becomes NULL (PERMISSIVE mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_READ = {
    "header": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Headed CSV with column types inferred from the values.

    Inference is an extra pass over the input; ``sampling_ratio`` below 1 reads
    only a fraction of the rows for it, at the risk of a narrower type.
    """
    return (
        spark.read.options(**_CSV_READ)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )


def csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with every column read as text, named by the header."""
    return spark.read.options(**_CSV_READ).csv(path)


def csv_declared(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headed CSV bound by position to a declared schema (StructType or DDL)."""
    return (
        spark.read.options(**_CSV_READ)
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )


def json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; types are inferred unless a schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its stored schema."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Overwrite a JSON-lines folder, optionally compressed (e.g. ``lz4``)."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_csv(df: DataFrame, path: str, header: bool = True, compression: str | None = None) -> None:
    """Overwrite a CSV folder, text untrimmed, optionally compressed (e.g. ``snappy``)."""
    writer = df.write.mode("overwrite").options(**_CSV_WRITE).option("header", str(header).lower())
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
