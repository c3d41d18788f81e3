"""Language of web pages, by Bayesian fusion of text, markup, address and host.

Text.  Byte trigrams of a bounded sample of documents with a known language
give one hashed frequency table per language, and so the likelihood of a page's
visible text.  Trigrams of one text depend on each other, so long texts count
as :data:`EVIDENCE` independent ones at most.

Other evidence.  How often each declared markup language and each address
suffix goes with each language is counted over all pages by grouped
aggregation, with the text's beliefs as fractional counts.  The prior of a page
is the language mix of its host, smoothed by that of the host's domain, which
is smoothed by that of all pages; the page itself is left out of the counts.

A page without text, markup or address is judged by the evidence it has, in the
end by the mix of all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import saved, table

SAMPLE_ROWS = 4000  # documents per language that the trigram tables are made from, at most
BUCKETS = 1 << 16
EVIDENCE = 60  # trigrams that a text counts for at most
SMOOTH = 5.0  # pages that the wider group counts for in a host's mix

# Parts left open reach to the end of the page or to the next tag, so that no stretch is searched twice.
UNSEEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^<>]*>?", re.DOTALL | re.IGNORECASE)
DECLARED = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.IGNORECASE)


def trigrams(text: str) -> np.ndarray:
    data = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    return ((data[:-2] * 65536 + data[1:-1] * 256 + data[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Log trigram frequencies per language, from about :data:`SAMPLE_ROWS` random documents of each, or all if fewer."""
    named = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in named.groupBy(language).count().collect()}
    share = reduce(lambda rest, kind: F.when(F.col(language) == kind, SAMPLE_ROWS / sizes[kind]).otherwise(rest), sizes, F.lit(0.0))
    sample = named.where(F.rand(6) < share).select(F.col(language).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for kind, body in zip(*(column.to_pylist() for column in batch.columns)):
                totals[kind] = totals.get(kind, 0) + np.bincount(trigrams(body), minlength=BUCKETS)
        for kind, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(seen)), pa.array(seen), pa.array(counts[seen])], names=["lang", "trigram", "n"])

    counts = {kind: np.zeros(BUCKETS) for kind in sorted(sizes)}
    for r in sample.mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.lang][r.trigram] = r.n
    return {kind: np.log((c + 0.5) / (c.sum() + 0.5 * BUCKETS)) for kind, c in counts.items()}


def text_beliefs(pages: DataFrame, tables: dict[str, np.ndarray], key: str, url: str, markup: str) -> DataFrame:
    """(key, host, domain, suffix, declared, beliefs): the text's log-likelihood per language and the other evidence."""
    shared = pages.sparkSession.sparkContext.broadcast(np.stack(list(tables.values())))
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"://([^/?#:]*)", 1))
    source = pages.select(F.col(key).alias("key"), host.alias("host"), F.col(markup).alias("markup"))
    schema = T.StructType([*source.schema[:2], T.StructField("declared", T.StringType()), T.StructField("beliefs", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            declared, beliefs = [], []
            for value in batch.column(2):
                page = value.as_py() or ""
                named = DECLARED.search(page)
                declared.append(named.group(1).lower()[:8] if named else "")
                grams = trigrams(html.unescape(UNSEEN.sub(" ", page)))
                weight = min(1.0, EVIDENCE / max(1, len(grams)))
                beliefs.append((shared.value[:, grams].sum(axis=1) * weight).tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(declared, pa.string()),
                                              pa.array(beliefs, pa.list_(pa.float64()))], names=schema.names)

    labels = F.split("host", r"\.")
    return source.mapInArrow(run, schema).withColumns({
        "domain": F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), "."), "suffix": F.element_at(labels, -1)})


def _shares(logs: list[Column]) -> list[Column]:
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    total = reduce(lambda a, b: a + b, [F.exp(x - top) for x in logs])
    return [F.exp(x - top) / total for x in logs]


def page_languages(pages: DataFrame, tables: dict[str, np.ndarray], key: str = "page_id", url: str = "url", markup: str = "html") -> DataFrame:
    """(``key``, lang, probability) of every row of ``pages``; ``tables`` comes from :func:`fit`.

    Without any known language both results are NULL.
    """
    if not tables:
        return pages.select(F.col(key), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    kinds = range(len(tables))
    shares = _shares([F.col("beliefs")[k] for k in kinds])
    read = text_beliefs(pages, tables, key, url, markup)
    seen = saved(read.select("*", *(s.alias(f"p{k}") for k, s in zip(kinds, shares))), "page-language-text")

    def mix(*by: str) -> DataFrame:
        return seen.groupBy(*by).agg(*(F.sum(f"p{k}").alias(f"{by[0]}{k}") for k in kinds))

    overall = seen.agg(*(F.sum(f"p{k}") for k in kinds)).first()
    overall = [(x or 0.0) + 1.0 for x in overall]
    joined = seen
    for by in ("host", "domain", "declared", "suffix"):
        joined = joined.join(mix(by), by)

    def smoothed(by: str, wider: list[Column]) -> list[Column]:
        own = [F.greatest(F.col(f"{by}{k}") - F.col(f"p{k}"), F.lit(0.0)) for k in kinds]
        total = reduce(lambda a, b: a + b, own)
        return [(o + SMOOTH * w) / (total + SMOOTH) for o, w in zip(own, wider)]

    prior = smoothed("host", smoothed("domain", [F.lit(x / sum(overall)) for x in overall]))
    # The chance of the declared language or suffix given a language, up to a factor that all languages share.
    given = {by: [F.log((F.greatest(F.col(f"{by}{k}") - F.col(f"p{k}"), F.lit(0.0)) + 0.5) / (overall[k] + 1)) for k in kinds]
             for by in ("declared", "suffix")}
    logs = [F.col("beliefs")[k] + F.log(prior[k]) + given["declared"][k] + given["suffix"][k] for k in kinds]
    final = joined.select(F.col("key").alias(key), *(x.alias(f"l{k}") for k, x in zip(kinds, logs)))
    named = [F.struct(s.alias("probability"), F.lit(name).alias("lang")) for s, name in zip(_shares([F.col(f"l{k}") for k in kinds]), tables)]
    best = F.array_max(F.array(*named))
    return final.select(key, best.alias("best")).select(key, "best.lang", "best.probability")


def page_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page; the trigram tables are learnt from ``documents``."""
    return page_languages(table(spark, folder, "pages"), fit(table(spark, folder, "documents")))
