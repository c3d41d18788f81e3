"""Keep the film-text table in step with a stream of film changes.

The change feed is read as a file stream.  Every micro-batch adds its changes to
the table's version log (see :mod:`halyard.streaming.version_log`), which takes
no join; readers, and now and then the stream itself, apply them to the last
whole table with :func:`halyard.plans.film_text.apply_changes`.  Progress is kept
in the checkpoint folder: after a stop or failure the query resumes at the first
batch not committed, and a replayed batch writes its own version again, so no
change is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halyard.plans import film_text as ft
from halyard.streaming.version_log import VersionLog


def _table(spark: SparkSession, path: str, null_safe: bool = False) -> VersionLog:
    return VersionLog(spark, path, lambda base, changes: ft.apply_changes(base, changes, null_safe, ["version", "seq"]))


def initialize(film_text: DataFrame, table_path: str) -> None:
    """Write the starting table as version 0 unless the table already has versions."""
    table = _table(film_text.sparkSession, table_path)
    if table.base() is None:
        table.write_base(ft.film_text_of(film_text), 0)


def start(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    null_safe: bool = False,
    trigger_once_available: bool = True,
) -> StreamingQuery:
    """Start the sync query; returns the running query.  Readers must pass the same ``null_safe``."""
    feed = (
        spark.readStream.schema(ft.CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(feed_path)
    )
    table = _table(spark, table_path, null_safe)
    writer = feed.writeStream.foreachBatch(lambda batch, batch_id: table.append(batch, batch_id + 1)).option("checkpointLocation", checkpoint_path)
    if trigger_once_available:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current(spark: SparkSession, table_path: str, null_safe: bool = False) -> DataFrame:
    """The film-text table as of the last committed batch."""
    return _table(spark, table_path, null_safe).read()
