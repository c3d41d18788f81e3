"""The derived film-text table (film id, title, description), kept in step with films.

A database keeps this table current with triggers on insert, update and
delete of films.  Here the same rules are set-based transformations from one
snapshot of the table to the next, given a batch of changes; the streaming job
in :mod:`halyard.streaming.film_text_sync` applies them batch by batch.

Change rows carry ``op`` (``insert``, ``update``, ``delete``) and the before and
after values ``old_film_id``, ``old_title``, ``old_description``,
``new_film_id``, ``new_title``, ``new_description`` (before values are NULL
for an insert, after values for a delete).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.operators import maintenance as mt
from halyard.operators.changes import apply_log

COLUMNS = ["film_id", "title", "description"]

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("old_film_id", T.LongType()),
        T.StructField("old_title", T.StringType()),
        T.StructField("old_description", T.StringType()),
        T.StructField("new_film_id", T.LongType()),
        T.StructField("new_title", T.StringType()),
        T.StructField("new_description", T.StringType()),
    ]
)


def film_text_of(film: DataFrame) -> DataFrame:
    return film.select(F.col("film_id").cast("long"), "title", "description")


def apply_inserts(film_text: DataFrame, changes: DataFrame) -> DataFrame:
    inserted = changes.where(F.col("op") == "insert").select(
        F.col("new_film_id").alias("film_id"), F.col("new_title").alias("title"),
        F.col("new_description").alias("description"),
    )
    return mt.sync_inserts(film_text, inserted, COLUMNS)


def apply_updates(film_text: DataFrame, changes: DataFrame, null_safe: bool = False) -> DataFrame:
    updates = changes.where(F.col("op") == "update")
    return mt.sync_updates(film_text, updates, "film_id", ["title", "description"], null_safe=null_safe)


def apply_deletes(film_text: DataFrame, changes: DataFrame) -> DataFrame:
    deleted = changes.where(F.col("op") == "delete").select(F.col("old_film_id").alias("film_id"))
    return mt.sync_deletes(film_text, deleted, "film_id")


def apply_changes(film_text: DataFrame, changes: DataFrame, null_safe: bool = False, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Apply any number of changes in the order of ``order``, whatever film ids they touch."""
    return apply_log(film_text, changes, "film_id", COLUMNS[1:], order, null_safe)
