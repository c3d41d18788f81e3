"""Stopping streaming queries cleanly."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def stop_between_batches(query: StreamingQuery, spark: SparkSession, poll_seconds: float = 0.1) -> None:
    """Stop ``query`` after its current micro-batch, once it has run at least one.

    ``StreamingQuery.stop`` interrupts a running batch; the batch is replayed
    on restart, but jobs it had already submitted can still be finishing in the
    background.  Waiting for a gap between batches, and then for the
    context's jobs to drain, keeps a restart in the same application from
    overlapping them.
    """
    while query.isActive and (query.lastProgress is None or query.status["isTriggerActive"]):
        time.sleep(poll_seconds)
    query.stop()
    tracker = spark.sparkContext.statusTracker()
    while tracker.getActiveJobsIds():
        time.sleep(poll_seconds)
