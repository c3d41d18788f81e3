"""Film rental: catalogue views, sales reports, balances and stock lookups.

Functions take the rental tables as DataFrames (``film``, ``actor``,
``film_actor``, ``category``, ``film_category``, ``inventory``, ``rental``,
``payment``, ``customer``, ``store``, ``staff``, ``address``, ``city``,
``country``).  A routine that answers for one id in a database becomes a
table over all ids here; filter it for a single answer.

Sales reports aggregate the fact rows first (payments joined to their rental
and copy, summed per store or per film) and only then join the descriptive
tables, so the label joins see one row per store or film, not one per
payment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.functions.dates import previous_month_bounds
from halyard.functions.text import capitalize_first, full_name
from halyard.operators.audit import Rule, audit_domain
from halyard.operators.maintenance import apply_defaults, assign_new_ids

Tables = Mapping[str, DataFrame]


def _sorted_join(values: Column, sep: str) -> Column:
    """Sorted non-NULL values joined with ``sep``; NULL when there are none (as GROUP_CONCAT)."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


# ---------------------------------------------------------------- people lists


def customer_list(t: Tables) -> DataFrame:
    """Customers with name, address, zip, phone, city, country, ``active`` note and store."""
    c, a, ci, co = t["customer"], t["address"], t["city"], t["country"]
    return (
        c.join(a, "address_id")
        .join(ci, "city_id")
        .join(co, "country_id")
        .select(
            F.col("customer_id").alias("ID"),
            full_name(F.col("first_name"), F.col("last_name")).alias("name"),
            "address",
            F.col("postal_code").alias("zip_code"),
            "phone",
            "city",
            "country",
            F.when(F.col("active"), "active").otherwise("").alias("notes"),
            F.col("store_id").alias("SID"),
        )
    )


def staff_list(t: Tables) -> DataFrame:
    """Staff with name, address, zip, phone, city, country and store."""
    s, a, ci, co = t["staff"], t["address"], t["city"], t["country"]
    return (
        s.join(a, "address_id")
        .join(ci, "city_id")
        .join(co, "country_id")
        .select(
            F.col("staff_id").alias("ID"),
            full_name(F.col("first_name"), F.col("last_name")).alias("name"),
            "address",
            F.col("postal_code").alias("zip_code"),
            "phone",
            "city",
            "country",
            F.col("store_id").alias("SID"),
        )
    )


# ---------------------------------------------------------------- catalogue


def film_list(t: Tables, recase: bool = False) -> DataFrame:
    """One row per (film, category name) for films with a category and a cast.

    ``actors`` is every cast member's ``first last`` sorted by code point and
    joined with ``', '`` (never truncated), one entry per cast row and per
    category row of that name.  ``recase=True`` rewrites each name field as
    its first letter upper case and the rest lower case before sorting.
    """
    actor = t["actor"]
    first, last = F.col("first_name"), F.col("last_name")
    if recase:
        first, last = capitalize_first(first), capitalize_first(last)
    cast = (
        t["film_actor"]
        .join(actor.select("actor_id", full_name(first, last).alias("actor_name")), "actor_id")
        .groupBy("film_id")
        .agg(F.collect_list("actor_name").alias("cast"))
    )
    categories = (
        t["film_category"]
        .join(t["category"].select("category_id", F.col("name").alias("category")), "category_id")
        .groupBy("film_id", "category")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    film = t["film"].select(
        F.col("film_id"), "title", "description", F.col("rental_rate").alias("price"), "length", "rating"
    )
    return (
        categories.join(cast, "film_id")
        .join(film, "film_id")
        .select(
            F.col("film_id").alias("FID"),
            "title",
            "description",
            "category",
            "price",
            "length",
            "rating",
            _sorted_join(F.flatten(F.array_repeat(F.col("cast"), F.col("copies").cast("int"))), ", ").alias("actors"),
        )
    )


def film_list_by_category_count(t: Tables) -> DataFrame:
    """Rows of the film catalogue per category name; the casts are not joined into texts for it."""
    cast = t["film_actor"].join(t["actor"], "actor_id", "left_semi").select("film_id")
    listed = t["film_category"].join(t["film"], "film_id", "left_semi").join(cast, "film_id", "left_semi")
    return (
        listed.select("film_id", "category_id").distinct()
        .join(t["category"].select("category_id", F.col("name").alias("category")), "category_id")
        .select("film_id", "category").distinct()
        .groupBy("category").agg(F.count("*").alias("catalogue_rows"))
    )


def actor_info(t: Tables) -> DataFrame:
    """Per actor: ``category: title, title; category: ...`` with both levels sorted.

    Parts are built per category, deduplicated, sorted and joined with ``'; '``;
    NULL for an actor with no categorized film.
    """
    films = (
        t["film_actor"]
        .join(t["film_category"], "film_id")
        .join(t["category"].select("category_id", F.col("name").alias("category")), "category_id")
        .join(t["film"].select("film_id", "title"), "film_id")
    )
    parts = (
        films.groupBy("actor_id", "category_id", "category")
        .agg(_sorted_join(F.collect_list("title"), ", ").alias("titles"))
        .select("actor_id", F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("part"))
    )
    info = parts.groupBy("actor_id").agg(_sorted_join(F.collect_set("part"), "; ").alias("film_info"))
    return t["actor"].join(info, "actor_id", "left").select("actor_id", "first_name", "last_name", "film_info")


# ---------------------------------------------------------------- sales


def _paid_copies(t: Tables) -> DataFrame:
    """Payments with the copy they paid for (payments without a known rental drop out)."""
    return (
        t["payment"]
        .where(F.col("rental_id").isNotNull())
        .select("rental_id", "amount")
        .join(t["rental"].select("rental_id", "inventory_id"), "rental_id")
        .join(t["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id")
    )


def sales_by_store(t: Tables) -> DataFrame:
    """Payment total per store owning the rented copy, labelled ``city,country`` and manager.

    Ordered by country, city, then total.
    """
    totals = _paid_copies(t).groupBy("store_id").agg(F.sum("amount").cast(T.DecimalType(15, 2)).alias("total_sales"))
    labels = (
        t["store"]
        .select("store_id", "manager_staff_id", "address_id")
        .join(t["address"].select("address_id", "city_id"), "address_id")
        .join(t["city"].select("city_id", "city", "country_id"), "city_id")
        .join(t["country"].select("country_id", "country"), "country_id")
        .join(
            t["staff"].select(F.col("staff_id").alias("manager_staff_id"), "first_name", "last_name"),
            "manager_staff_id",
        )
    )
    return (
        totals.join(labels, "store_id")
        .orderBy("country", "city", "total_sales")
        .select(
            F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
            full_name(F.col("first_name"), F.col("last_name")).alias("manager"),
            "total_sales",
        )
    )


def sales_by_category(t: Tables) -> DataFrame:
    """Payment total per category name, largest first; a film counts fully in each category."""
    per_film = _paid_copies(t).groupBy("film_id").agg(F.sum("amount").alias("paid"))
    film_ids = t["film"].select("film_id")
    return (
        per_film.join(film_ids, "film_id")
        .join(t["film_category"].select("film_id", "category_id"), "film_id")
        .join(t["category"].select("category_id", F.col("name").alias("category")), "category_id")
        .groupBy("category")
        .agg(F.sum("paid").cast(T.DecimalType(15, 2)).alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc("category"))
    )


# ---------------------------------------------------------------- customers


def customer_balance(t: Tables, as_of: dt.datetime) -> DataFrame:
    """Each customer's balance at ``as_of``: rental fees plus overdue days, less payments.

    Rentals up to ``as_of`` whose copy and film exist count; their late days
    (calendar days rented beyond the film's rental duration) count in full,
    even when the return is after ``as_of``, and are 0 while not returned.
    Payments up to ``as_of`` are subtracted.  Exact decimal(18,2), uncapped.
    """
    # The cut-off is a wall-clock time, like the rental timestamps: build it from
    # text so no time-zone conversion applies.
    cutoff = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    rentals = (
        t["rental"]
        .where(F.col("rental_date") <= cutoff)
        .select("customer_id", "inventory_id", "rental_date", "return_date")
        .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .join(t["film"].select("film_id", "rental_rate", "rental_duration"), "film_id")
    )
    late = F.greatest(
        F.datediff(F.to_date("return_date"), F.to_date("rental_date")) - F.col("rental_duration"), F.lit(0)
    )
    charges = rentals.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("fees"), F.sum(F.coalesce(late, F.lit(0))).alias("late")
    )
    paid = (
        t["payment"]
        .where(F.col("payment_date") <= cutoff)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("paid"))
    )
    dec = T.DecimalType(18, 2)
    return (
        t["customer"]
        .select("customer_id")
        .join(charges, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            (
                F.coalesce(F.col("fees"), F.lit(0)).cast(dec)
                + F.coalesce(F.col("late"), F.lit(0)).cast(dec)
                - F.coalesce(F.col("paid"), F.lit(0)).cast(dec)
            ).cast(dec).alias("balance"),
        )
    )


def rewards(t: Tables, min_purchases: int, min_amount: float, as_of: dt.date, verbose: bool = True) -> DataFrame:
    """Customers whose payment count and total in the month before ``as_of`` both exceed the minimums.

    Both minimums must be positive.  The month runs from its first to its last
    day, by the payment's date.
    """
    if not min_purchases or min_purchases <= 0 or not min_amount or min_amount <= 0:
        raise ValueError("min_purchases and min_amount must both be greater than zero")
    first, last = previous_month_bounds(as_of)
    day = F.to_date("payment_date")
    qualified = (
        t["payment"]
        .where((day >= F.lit(first)) & (day <= F.lit(last)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .where((F.col("n") > F.lit(min_purchases)) & (F.col("total") > F.lit(min_amount).cast("decimal(10,2)")))
        .select("customer_id")
    )
    found = t["customer"].join(qualified, "customer_id", "left_semi")
    if verbose:
        print(f"customers found: {found.count()}")
    return found


# ---------------------------------------------------------------- stock


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals not yet returned."""
    return rental.where(F.col("return_date").isNull())


def overdue_rentals(t: Tables, as_of: dt.date) -> DataFrame:
    """Rentals still out at ``as_of`` for more days than their film allows, with customer, phone and film.

    A rental without a known copy or film is left out; one without a known
    customer or address stays, with NULL there.
    """
    out = F.datediff(F.lit(as_of), F.to_date("rental_date"))
    late = (
        open_rentals(t["rental"])
        .select("rental_id", "customer_id", "inventory_id", out.alias("days"))
        .join(t["inventory"].select("inventory_id", "film_id"), "inventory_id")
        .join(t["film"].select("film_id", "title", "rental_duration"), "film_id")
        .where(F.col("days") > F.col("rental_duration"))
    )
    people = (
        t["customer"]
        .select("customer_id", "address_id", full_name(F.col("first_name"), F.col("last_name")).alias("customer"))
        .join(t["address"].select("address_id", "phone"), "address_id", "left")
        .select("customer_id", "customer", "phone")
    )
    return late.join(people, "customer_id", "left").select(
        "rental_id", "customer_id", "customer", "phone", "film_id", "title",
        (F.col("days") - F.col("rental_duration")).cast("int").alias("days_overdue"),
    )


def film_in_stock(t: Tables) -> DataFrame:
    """Copies with no open rental (including copies never rented)."""
    return (
        t["inventory"]
        .select("inventory_id", "film_id", "store_id")
        .join(open_rentals(t["rental"]).select("inventory_id"), "inventory_id", "left_anti")
    )


def film_not_in_stock(t: Tables) -> DataFrame:
    """Copies with at least one open rental."""
    return (
        t["inventory"]
        .select("inventory_id", "film_id", "store_id")
        .join(open_rentals(t["rental"]).select("inventory_id"), "inventory_id", "left_semi")
    )


def copy_count(copies: DataFrame, film_id: int, store_id: int) -> int:
    """Number of copies of ``film_id`` at ``store_id`` in a stock table."""
    return copies.where((F.col("film_id") == film_id) & (F.col("store_id") == store_id)).count()


def register_stock_functions(spark: SparkSession, t: Tables) -> None:
    """SQL table functions ``film_in_stock(film, store)`` and ``film_not_in_stock(film, store)``."""
    film_in_stock(t).createOrReplaceTempView("film_in_stock_v")
    film_not_in_stock(t).createOrReplaceTempView("film_not_in_stock_v")
    for name in ("film_in_stock", "film_not_in_stock"):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(f BIGINT, s BIGINT) "
            "RETURNS TABLE (inventory_id BIGINT, film_id BIGINT, store_id BIGINT) "
            f"RETURN SELECT inventory_id, film_id, store_id FROM {name}_v WHERE film_id = f AND store_id = s"
        )


def inventory_holder(t: Tables) -> DataFrame:
    """Every copy with the number of its open rentals and the (lowest) customer holding it."""
    held = (
        open_rentals(t["rental"])
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("open_rentals"), F.min("customer_id").alias("customer_id"))
    )
    return (
        t["inventory"]
        .select("inventory_id")
        .join(held, "inventory_id", "left")
        .select("inventory_id", "customer_id", F.coalesce("open_rentals", F.lit(0)).alias("open_rentals"))
    )


def inventory_in_stock(t: Tables) -> DataFrame:
    """Every copy with ``in_stock``: true when it has no open rental."""
    on_loan = open_rentals(t["rental"]).select("inventory_id").distinct().withColumn("__out", F.lit(True))
    return (
        t["inventory"]
        .select("inventory_id")
        .join(on_loan, "inventory_id", "left")
        .select("inventory_id", F.col("__out").isNull().alias("in_stock"))
    )


# ---------------------------------------------------------------- film table rules

# Declared rules of the film table: required columns, unsigned durations and
# lengths, the title length limit and the rating enum.
FILM_RULES = [
    Rule("film_id", "not_null"),
    Rule("title", "not_null"),
    Rule("rental_duration", "not_null"),
    Rule("rental_rate", "not_null"),
    Rule("rental_duration", "unsigned"),
    Rule("length", "unsigned"),
    Rule("title", "max_length", 255),
    Rule("rating", "domain", ("G", "PG", "PG-13", "R", "NC-17")),
]

FILM_COLUMNS = [
    ("film_id", "bigint"),
    ("title", "string"),
    ("description", "string"),
    ("release_year", "smallint"),
    ("language_id", "int"),
    ("original_language_id", "int"),
    ("rental_duration", "smallint"),
    ("rental_rate", "decimal(4,2)"),
    ("length", "int"),
    ("replacement_cost", "decimal(5,2)"),
    ("rating", "string"),
    ("special_features", "array<string>"),
    ("last_update", "timestamp"),
]


def audit_film(film: DataFrame) -> DataFrame:
    return audit_domain(film, "film", FILM_RULES)


def film_defaults() -> dict[str, Column]:
    """Column defaults of the film table; ``last_update`` is the job's run time."""
    return {
        "description": F.lit(None).cast("string"),
        "release_year": F.lit(None).cast("smallint"),
        "original_language_id": F.lit(None).cast("int"),
        "rental_duration": F.lit(3).cast("smallint"),
        "rental_rate": F.lit("4.99").cast("decimal(4,2)"),
        "length": F.lit(None).cast("int"),
        "replacement_cost": F.lit("19.99").cast("decimal(5,2)"),
        "rating": F.lit("G"),
        "special_features": F.lit(None).cast("array<string>"),
        "last_update": F.current_timestamp(),
    }


def insert_films(new_films: DataFrame, film: DataFrame) -> DataFrame:
    """Complete inserted films (title, language_id given) with defaults and new ids above the existing ones."""
    with_ids = assign_new_ids(new_films, film, "film_id")
    filled = apply_defaults(with_ids, film_defaults(), [c for c, _ in FILM_COLUMNS])
    return filled.select(*[F.col(c).cast(d).alias(c) for c, d in FILM_COLUMNS])
