"""Film rental from its log: charges against payments, pressure on the stock, companions of a film and overdue rentals.

The log holds a rental each time it was saved; its latest row counts
(:func:`current_rentals`).  Times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.session import stored
from halyard.sources import files

PAIRS_PER_TASK = 1_000_000  # pairs of films with a common renter

_CURRENT = "(SELECT DISTINCT ON (rental_id) * FROM film_rental_log ORDER BY rental_id, last_update DESC)"

RENTAL_CHARGE_AUDIT_SQL = f"""
WITH paid AS (SELECT DISTINCT ON (payment_id) * FROM film_payments),
charges AS (
  SELECT rental_id, customer_id,
         rental_rate + greatest(coalesce(date_diff('day', rental_date::DATE, return_date::DATE), 0) - rental_duration, 0) AS charged
  FROM {_CURRENT} JOIN film_copies USING (inventory_id) JOIN film_titles USING (film_id))
SELECT c.rental_id, NULL AS payment_id, c.customer_id, charged::DECIMAL(18,2), coalesce(sum(amount), 0)::DECIMAL(18,2) AS paid,
       CASE WHEN coalesce(sum(amount), 0) < charged THEN 'short' ELSE 'over' END AS finding
FROM charges c LEFT JOIN paid p ON c.rental_id = p.rental_id GROUP BY c.rental_id, c.customer_id, charged HAVING coalesce(sum(amount), 0) <> charged
UNION ALL
SELECT rental_id, payment_id, customer_id, NULL, amount, 'unassigned' FROM paid p
WHERE NOT EXISTS (SELECT 1 FROM film_rental_log l WHERE l.rental_id = p.rental_id)
"""

RENTAL_STOCK_PRESSURE_SQL = f"""
WITH watched AS (SELECT min(rental_date) AS a, max(last_update) AS b FROM film_rental_log),
outs AS (
  SELECT store_id, film_id, inventory_id, rental_date AS s, least(coalesce(return_date, b), b) AS e
  FROM {_CURRENT} JOIN film_copies USING (inventory_id), watched WHERE rental_date < least(coalesce(return_date, b), b)),
moments AS (SELECT store_id, film_id, s AS t FROM outs UNION SELECT store_id, film_id, e FROM outs),
slices AS (SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS u FROM moments),
levels AS (
  SELECT s.store_id, s.film_id, t, u, count(DISTINCT inventory_id) AS n
  FROM slices s JOIN outs o ON s.store_id = o.store_id AND s.film_id = o.film_id AND o.s <= t AND o.e >= u GROUP BY ALL),
stock AS (SELECT store_id, film_id, count(*) AS copies FROM film_copies GROUP BY ALL)
SELECT k.store_id, k.film_id, copies, coalesce(max(n), 0) AS peak, coalesce(sum(epoch(u - t)) FILTER (n = copies), 0) / 3600 AS hours_none_left
FROM stock k LEFT JOIN levels l ON k.store_id = l.store_id AND k.film_id = l.film_id GROUP BY k.store_id, k.film_id, copies
"""

RENTAL_FILM_COMPANIONS_SQL = f"""
WITH renters AS (SELECT DISTINCT film_id, customer_id FROM {_CURRENT} JOIN film_copies USING (inventory_id)),
sizes AS (SELECT film_id, count(*) AS n FROM renters GROUP BY ALL),
pairs AS (SELECT a.film_id, b.film_id AS companion_id, count(*) AS shared FROM renters a JOIN renters b USING (customer_id) WHERE a.film_id <> b.film_id GROUP BY ALL),
rated AS (
  SELECT p.*, shared / (a.n + b.n - shared) AS similarity FROM pairs p JOIN sizes a ON p.film_id = a.film_id JOIN sizes b ON companion_id = b.film_id)
SELECT film_id, (row_number() OVER (PARTITION BY film_id ORDER BY similarity DESC, companion_id))::INT AS place, companion_id, shared, similarity
FROM rated QUALIFY place <= 10
"""

RENTAL_STREAM_ALERTS_SQL = f"""
SELECT rental_id, inventory_id, customer_id, film_id, title,
       date_trunc('day', rental_date)::TIMESTAMP + to_days(rental_duration + 1) AS deadline, return_date
FROM {_CURRENT} JOIN film_copies USING (inventory_id) JOIN film_titles USING (film_id)
WHERE deadline <= (SELECT max(last_update) FROM film_rental_log) AND (return_date IS NULL OR return_date >= deadline)
"""


def current_rentals(log: DataFrame) -> DataFrame:
    """The latest row of each rental in ``log``; rows without a rental id are left out."""
    others = [c for c in log.columns if c not in ("rental_id", "last_update")]
    newest = log.where("rental_id IS NOT NULL").groupBy("rental_id").agg(F.max(F.struct("last_update", *others)).alias("r"))
    return newest.select("rental_id", "r.*")


def charge_audit(log: DataFrame, copies: DataFrame, films: DataFrame, payments: DataFrame) -> DataFrame:
    """Rentals paid ``short`` or ``over`` their charge, and payments ``unassigned`` to any rental.

    The charge is the film's rate and 1.00 for each day beyond those allowed.
    Rentals of unknown copies or films cannot be charged and are left out.
    """
    money = "decimal(18,2)"
    late = F.greatest(F.datediff(F.to_date("return_date"), F.to_date("rental_date")) - F.col("rental_duration"), F.lit(0))
    charges = (
        current_rentals(log).join(copies.select("inventory_id", "film_id"), "inventory_id")
        .join(films.select("film_id", "rental_rate", "rental_duration"), "film_id")
        .select("rental_id", "customer_id", (F.col("rental_rate") + F.coalesce(late, F.lit(0))).cast(money).alias("charged"))
    )
    once = payments.groupBy("payment_id").agg(F.max(F.struct("rental_id", "customer_id", "amount")).alias("p")).select("payment_id", "p.*")
    per_rental = once.where("rental_id IS NOT NULL").groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    wrong = (
        charges.join(per_rental, "rental_id", "left").withColumn("paid", F.coalesce("paid", F.lit(0)).cast(money)).where("paid != charged")
        .select("rental_id", F.lit(None).cast("long").alias("payment_id"), "customer_id", "charged", "paid", F.when(F.col("paid") < F.col("charged"), "short").otherwise("over").alias("finding"))
    )
    # Payments without a rental id need no look into the log, where they would all meet in one task.
    unknown = once.where("rental_id IS NOT NULL").join(log.select("rental_id"), "rental_id", "left_anti").select(once.columns)
    return wrong.union(once.where("rental_id IS NULL").union(unknown).select(
        "rental_id", "payment_id", "customer_id", F.lit(None).cast(money), F.col("amount").cast(money), F.lit("unassigned")))


def _seconds(time: Column) -> Column:
    """Seconds from 1970 of a time without a zone, fractions included."""
    return (F.unix_date(F.to_date(time)) * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.date_part(F.lit("SECOND"), time)).cast("decimal(18,6)")


def stock_pressure(log: DataFrame, copies: DataFrame) -> DataFrame:
    """Copies of each film and store, the most that were out at once, and the hours in which none was left.

    A sweep over time adds up copies going out and coming back.  It runs within
    each month, on top of the sum of the months before, so the rentals of a film
    with very many copies are spread over several tasks.
    """
    start, end = log.agg(F.min(_seconds(F.col("rental_date"))), F.max(_seconds(F.col("last_update")))).first()
    watched = F.lit(end).cast("decimal(18,6)")
    rentals = (
        current_rentals(log).select("inventory_id", _seconds(F.col("rental_date")).alias("at"), F.least(F.coalesce(_seconds(F.col("return_date")), watched), watched).alias("back"))
        .where("at < back")
    )
    # Rentals of one copy that overlap count once.
    by_copy = Window.partitionBy("inventory_id").orderBy("at", "back")
    apart = F.col("at") > F.coalesce(F.max("back").over(by_copy.rowsBetween(Window.unboundedPreceding, -1)), F.col("at") - 1)
    spells = (
        rentals.withColumn("first", apart.cast("int")).withColumn("spell", F.sum("first").over(by_copy))
        .groupBy("inventory_id", "spell").agg(F.min("at").alias("at"), F.max("back").alias("back"))
    )
    film = ["store_id", "film_id"]
    moves = F.explode(F.array(F.struct("at", F.lit(1).alias("change")), F.struct(F.col("back").alias("at"), F.lit(-1).alias("change"))))
    events = (
        spells.join(copies, "inventory_id").select(*film, moves.alias("move")).groupBy(*film, F.col("move.at").alias("at")).agg(F.sum("move.change").alias("change"))
        .withColumn("month", F.floor(F.col("at") / (30 * 86400)))
    )
    months = Window.partitionBy(*film).orderBy("month")
    carried = events.groupBy(*film, "month").agg(F.sum("change").alias("net"), F.min("at").alias("first")).select(
        *film, "month", (F.sum("net").over(months) - F.col("net")).alias("before"), F.lead("first").over(months).alias("following"))
    in_month = Window.partitionBy(*film, "month").orderBy("at")
    stock = copies.groupBy(*film).agg(F.count("*").alias("copies"))
    levels = events.join(carried, [*film, "month"]).select(
        *film, (F.col("before") + F.sum("change").over(in_month)).alias("out"), (F.coalesce(F.lead("at").over(in_month), "following", watched) - F.col("at")).alias("lasts"))
    spent = levels.groupBy(*film, "out").agg(F.sum("lasts").alias("lasts"))
    return stock.join(spent, film, "left").groupBy(*film, "copies").agg(
        F.coalesce(F.max("out"), F.lit(0)).alias("peak"),
        (F.coalesce(F.sum(F.when(F.col("out") == F.col("copies"), F.col("lasts"))), F.lit(0)).cast("double") / 3600).alias("hours_none_left"))


def film_companions(log: DataFrame, copies: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` films whose renters overlap most with each film's own, by shared renters over all renters of both.

    Companions are dealt to parts.  Each film meets the other films of its
    renters part by part, so neither a busy customer nor a popular film falls to
    one task.  The number of tasks follows the number of pairs, which bounds
    what a task has to count, and only a part's best companions leave it.
    """
    renters = current_rentals(log).join(copies, "inventory_id").where("customer_id IS NOT NULL AND film_id IS NOT NULL").select("film_id", "customer_id").distinct()
    renters = stored(renters.join(renters.groupBy("film_id").agg(F.count("*").alias("renters")), "film_id"), "film-renters")
    pairs = renters.groupBy("customer_id").agg(F.count("*").alias("films")).agg(F.sum(F.col("films").cast("double") ** 2)).first()[0] or 0
    tasks, parts, meeting = int(pairs // PAIRS_PER_TASK) + 1, 8, ["customer_id", "part"]
    films = renters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(tasks, *meeting)
    others = (
        renters.withColumn("part", F.pmod(F.hash("film_id"), F.lit(parts))).repartition(tasks, *meeting).groupBy(*meeting)
        .agg(F.collect_list(F.struct(F.col("film_id").alias("companion_id"), F.col("renters").alias("others"))).alias("rented"))
    )
    # Spark takes the copies in ``films`` for as small as the stored rows and would broadcast them.
    shared = (
        films.join(others.hint("merge"), meeting).select("film_id", "part", "renters", "rented")
        .repartition(tasks, "film_id", "part")
        .select("film_id", "part", "renters", F.inline("rented")).where("film_id != companion_id")
        .groupBy("film_id", "part", "renters", "companion_id", "others").agg(F.count("*").alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("renters") + F.col("others") - F.col("shared")))
    )
    best = [F.desc("similarity"), F.col("companion_id")]
    of_part = shared.withColumn("place", F.row_number().over(Window.partitionBy("film_id", "part").orderBy(*best))).where(F.col("place") <= count)
    return (
        of_part.withColumn("place", F.row_number().over(Window.partitionBy("film_id").orderBy(*best))).where(F.col("place") <= count)
        .select("film_id", "place", "companion_id", "shared", "similarity")
    )


def with_deadline(rentals: DataFrame, copies: DataFrame, films: DataFrame) -> DataFrame:
    """``rentals`` of known copies and films with film, title and the midnight by which they should be back."""
    due = F.to_date("rental_date") + F.col("rental_duration") + 1
    return (
        rentals.join(copies.select("inventory_id", "film_id"), "inventory_id").join(films.select("film_id", "title", "rental_duration"), "film_id")
        .withColumn("deadline", due.cast("timestamp_ntz")).drop("rental_duration")
    )


def charge_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return charge_audit(*(files.table(spark, root, name) for name in ("film_rental_log", "film_copies", "film_titles", "film_payments")))


def stock_pressure_job(spark: SparkSession, root: str) -> DataFrame:
    return stock_pressure(files.table(spark, root, "film_rental_log"), files.table(spark, root, "film_copies"))


def film_companions_job(spark: SparkSession, root: str) -> DataFrame:
    return film_companions(files.table(spark, root, "film_rental_log"), files.table(spark, root, "film_copies"))
