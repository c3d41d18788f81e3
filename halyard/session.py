"""Session helpers: recommended settings and a shared scratch location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins into
# broadcast joins only once the runtime size of a side is known to be small.
# Streaming state lives in RocksDB, so large de-duplication state spills to
# local disk instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    It is read from ``spark.checkpoint.dir`` or from the SparkContext's
    checkpoint directory.  Jobs that cut lineage or stage intermediate tables
    write below it, so every executor can reach the files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a path all executors can reach"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the checkpoint folder for ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back, so that later steps reread files instead of computing it again."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
