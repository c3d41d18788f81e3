"""Prepare a text corpus for training: filter, deduplicate, mask and pack documents.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the other tables, and returns a DataFrame.
Every stage's result is written and read back before the next one starts.

A NULL or empty text is rejected by the quality rules like any other without
words.  Of repeated texts the near-copy stage keeps the one with the least id.
Texts of any length are read whole.  Without documents the result is empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from halyard.llm import near_copies, packing, personal_data, quality_model, quality_rules
from halyard.llm.common import saved, table


def good_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def good_by_model(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on their labels, accepts."""
    return quality_model.keep_good(docs, quality_model.fit(docs, table(spark, folder, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one(docs)


def masked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data masked."""
    return personal_data.mask(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", good_by_rules),
    ("quality_model", good_by_model),
    ("near_copies", one_of_each),
    ("personal_data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
