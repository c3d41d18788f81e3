"""Running per-country reading count and mean CO2 from a stream of device readings.

Readings are identified by (device_id, timestamp); re-sent copies count once.
Deduplication keeps every key seen in the streaming state store, with no
watermark, because a late reading must still count whenever it arrives; the
state grows with the number of distinct readings (use the RocksDB state store
provider for large streams).  The aggregate is written in complete mode: each
micro-batch overwrites the small per-country result table, so a replayed
batch leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from halyard.sources.schemas import IOT_SCHEMA
from halyard.streaming.version_log import VersionLog


def country_co2(readings: DataFrame) -> DataFrame:
    """cn, readings (distinct), avg_co2 over distinct readings."""
    return (
        readings.dropDuplicates(["device_id", "timestamp"])
        .groupBy("cn")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("c02_level").alias("avg_co2"))
    )


def _table(spark: SparkSession, path: str) -> VersionLog:
    """The result table; every version is whole, so there are no changes to merge."""
    return VersionLog(spark, path, lambda base, changes: base)


def start(
    spark: SparkSession,
    feed_path: str,
    result_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    feed_format: str = "parquet",
    available_now: bool = True,
) -> StreamingQuery:
    feed = (
        spark.readStream.schema(IOT_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .format(feed_format)
        .load(feed_path)
    )

    table = _table(spark, result_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.write_base(batch, batch_id + 1)

    writer = (
        country_co2(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def result(spark: SparkSession, result_path: str) -> DataFrame:
    """The per-country result as of the last committed batch."""
    return _table(spark, result_path).read()
