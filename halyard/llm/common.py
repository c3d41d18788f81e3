"""Shared helpers of the corpus operators: tables, lineage cuts and bounded labelled samples."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the cluster's checkpoint folder and read it back.

    Later steps then reread files that every executor can reach instead of
    recomputing the plan, also after an executor is lost.  A local session
    without a checkpoint folder gets a fresh temporary one.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text divides by 5."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(id, text, label) of at most ``rows`` labelled documents outside the held-out fifth.

    Documents are taken in the order of a hash of their id, so the sample is
    the same on every run.  Repeated label rows of one document count once
    (the larger label).  Only ids and labels are gathered, never texts: the
    chosen ids, at most ``rows`` of them, are broadcast to the text scan.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")
