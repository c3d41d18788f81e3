"""Keep the latest reading of every device from a stream of readings.

Each micro-batch is reduced to one reading per device and added to the table's
version log (see :mod:`halyard.streaming.version_log`).  The greatest timestamp
wins in whatever order readings arrive, so late and re-sent readings, batch
sizes, restarts and replayed batches do not change the table, and no streaming
state is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from halyard.sources.schemas import IOT_SCHEMA
from halyard.streaming.version_log import VersionLog

COLUMNS = ["device_id", "timestamp", "device_name", "cn", "battery_level", "c02_level", "humidity", "temp", "scale", "lcd"]
SCHEMA = T.StructType([IOT_SCHEMA[name] for name in COLUMNS])


def latest_readings(readings: DataFrame) -> DataFrame:
    """The reading with the greatest timestamp of each device, as stored; rows without a device are left out."""
    return (
        readings.where(F.col("device_id").isNotNull())
        .groupBy("device_id").agg(F.max(F.struct(*COLUMNS[1:])).alias("reading"))
        .select("device_id", "reading.*")
    )


def _table(spark: SparkSession, path: str) -> VersionLog:
    return VersionLog(spark, path, lambda base, newer: latest_readings(base.union(newer.select(*COLUMNS))))


def start(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; returns the running query."""
    feed = spark.readStream.schema(IOT_SCHEMA).option("maxFilesPerTrigger", str(files_per_batch)).parquet(feed_path)
    table = _table(spark, table_path)
    if table.base() is None:
        table.write_base(spark.createDataFrame([], SCHEMA), 0)
    writer = feed.writeStream.foreachBatch(lambda batch, batch_id: table.append(latest_readings(batch), batch_id + 1)).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest reading of every device as of the last committed batch."""
    return _table(spark, table_path).read()
