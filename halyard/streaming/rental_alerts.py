"""Follow the rental log as a stream: who holds each copy, and which rentals are out past their deadline.

Two tables are kept as version logs (:mod:`halyard.streaming.version_log`): the
current row of every rental, and the alerts.  The stream's time is the greatest
``last_update`` seen.  Every micro-batch looks again at the rentals that it
changed and at those whose deadline has passed since the batch before, so an
alert is raised in time even if its rental sends no further record.  One raised
before a late record showed a timely return is withdrawn.

Both tables follow from the batches so far and a replayed batch writes its
versions again, so restarts neither lose nor repeat an alert.  No record is too
late to count, which a watermark could not promise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from halyard.plans.film_rental import current_rentals, with_deadline
from halyard.streaming.version_log import VersionLog

RENTAL = [("inventory_id", T.LongType()), ("customer_id", T.LongType()), ("rental_date", T.TimestampNTZType()), ("return_date", T.TimestampNTZType())]
FILM = [("film_id", T.LongType()), ("title", T.StringType()), ("deadline", T.TimestampNTZType())]
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in [("rental_id", T.LongType()), ("last_update", T.TimestampNTZType()), *RENTAL, *FILM]])
ALERT = ["rental_id", "inventory_id", "customer_id", "film_id", "title", "deadline", "return_date"]


def _rentals(spark: SparkSession, path: str) -> VersionLog:
    return VersionLog(spark, f"{path}/rentals", lambda base, changes: current_rentals(base.unionByName(changes.drop("version"))))


def _alerts(spark: SparkSession, path: str) -> VersionLog:
    def merge(base: DataFrame, changes: DataFrame) -> DataFrame:
        every = base.withColumns({"overdue": F.lit(True), "version": F.lit(-1)}).unionByName(changes)
        newest = every.groupBy("rental_id").agg(F.max(F.struct("version", "overdue", *ALERT[1:])).alias("a"))
        return newest.where("a.overdue").select("rental_id", *(f"a.{c}" for c in ALERT[1:]))

    return VersionLog(spark, f"{path}/alerts", merge)


def start(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    copies: DataFrame,
    films: DataFrame,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over log files in ``feed_path``; returns the running query."""
    kinds = {f.name: f.dataType for f in SCHEMA}
    columns = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "last_update"]
    feed = (
        spark.readStream.schema(T.StructType([T.StructField(c, kinds[c]) for c in columns]))
        .option("maxFilesPerTrigger", str(files_per_batch)).parquet(feed_path)
    )
    rentals, alerts = _rentals(spark, table_path), _alerts(spark, table_path)
    for table, names in ((rentals, SCHEMA.names), (alerts, ALERT)):
        if table.base() is None:
            table.write_base(spark.createDataFrame([], SCHEMA).select(names), 0)

    def follow(batch: DataFrame, batch_id: int) -> None:
        changed = current_rentals(batch)
        known = with_deadline(changed, copies, films).select("rental_id", *(name for name, _ in FILM))
        earlier = rentals.read(up_to=batch_id).agg(F.max("last_update")).first()[0]
        rentals.append(changed.join(known, "rental_id", "left").select(SCHEMA.names), batch_id + 1)
        now = rentals.read(up_to=batch_id + 1)
        time = now.agg(F.max("last_update")).first()[0]
        passed = F.col("deadline") <= F.lit(time)
        fallen_due = passed if earlier is None else passed & (F.col("deadline") > F.lit(earlier))
        looked_at = now.join(changed.select("rental_id", F.lit(True).alias("changed")), "rental_id", "left").where(F.col("changed") | fallen_due)
        overdue: Column = F.coalesce(passed & (F.col("return_date").isNull() | (F.col("return_date") >= F.col("deadline"))), F.lit(False))
        raised = alerts.read(up_to=batch_id).select("rental_id", F.struct(*ALERT[1:]).alias("alert"))
        news = looked_at.withColumn("overdue", overdue).join(raised, "rental_id", "left").where(
            F.when(F.col("overdue"), ~F.col("alert").eqNullSafe(F.struct(*ALERT[1:]))).otherwise(F.col("alert").isNotNull()))
        alerts.append(news.select(*ALERT, "overdue"), batch_id + 1)

    writer = feed.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def overdue(spark: SparkSession, table_path: str) -> DataFrame:
    """The alerts that stand as of the last committed batch."""
    return _alerts(spark, table_path).read().select(ALERT)


def holders(spark: SparkSession, table_path: str) -> DataFrame:
    """(inventory_id, customer_id, rental_id) of every copy that is out, by its latest open rental."""
    out = _rentals(spark, table_path).read().where("return_date IS NULL AND inventory_id IS NOT NULL")
    return out.groupBy("inventory_id").agg(F.max(F.struct("rental_date", "rental_id", "customer_id")).alias("r")).select("inventory_id", "r.customer_id", "r.rental_id")
