"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Features.  A text is split at ASCII white space.  Each word gives two streams:
its lower-case letters, and its form, where letters, capitals and digits
become ``a``, ``A`` and ``9`` and runs are shortened (``THE!!`` is ``A!``); a
word equal to the one before it has a form of its own.  The single words and
pairs of the first stream and the single forms, pairs and triples of the
second are hashed to ``2 ** BITS`` weights.  A score is the sparse dot product
of the weights with each kind's shares in the text, so it does not drift with
length.

Training.  The model is fitted on a bounded, documented sample of labelled
documents.  The sample is dealt to ``SHARDS`` groups, each trains its own
weights in parallel, and the mean of the weights is the model.  Only the
weights (``2 ** BITS`` floats per shard) travel to the driver and back.

A NULL or empty text has no features and gets the score of the bias alone.
Without labelled documents every score is 0.5.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import held_out, labelled_sample, table

BITS = 18
SHARDS = 8
SAMPLE_ROWS = 16_000
EPOCHS = 3
SCALE = 8.0
ALPHA, BETA, L1, L2 = 0.3, 1.0, 1e-4, 1e-4
THRESHOLD = 0.3

FORMS = bytes(
    ord("A") if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else ord("9") if chr(b) in "0123456789"
    else ord("a") if b >= 128 or chr(b) in "abcdefghijklmnopqrstuvwxyz" else b for b in range(256)
)
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
RUNS = re.compile(rb"(.)\1+", re.DOTALL)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(dict):
    """Word -> its two 32-bit hashes in one number; starts anew when full, so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        form = RUNS.sub(rb"\1", word.translate(FORMS))
        value = zlib.crc32(word.translate(None, NOT_LETTERS).lower()) << 32 | zlib.crc32(form)
        self[word] = value
        return value


def _slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    return (((hashes + np.uint64(kind)) * MIX) >> np.uint64(64 - BITS)).astype(np.int64)


def features(text: bytes | None, words: Words) -> list[np.ndarray]:
    """Weight positions of the text's n-grams, one array per kind; empty for a text without words."""
    tokens = (text or b"").split()
    if not tokens:
        return []
    both = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    stems, forms = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    forms[1:][both[1:] == both[:-1]] = 7
    pairs = forms[:-1] * MIX ^ forms[1:]
    kinds = [stems, stems[:-1] * MIX ^ stems[1:], forms, pairs, pairs[:-1] * MIX ^ forms[2:]]
    return [_slots(k, n) for n, k in enumerate(kinds) if len(k)]


def margin(weights: np.ndarray, bias: float, slots: Sequence[np.ndarray]) -> float:
    return bias + SCALE * sum(float(weights[s].mean()) for s in slots)


def probability(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def train(examples: Sequence[tuple[Sequence[np.ndarray], int]], epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias after ``epochs`` passes of per-coordinate follow-the-regularised-leader updates."""
    bias_slot = 1 << BITS
    z, n = np.zeros(bias_slot + 1), np.zeros(bias_slot + 1)

    def current(i: np.ndarray) -> np.ndarray:
        kept = np.sign(z[i]) * np.maximum(np.abs(z[i]) - L1, 0)
        return -kept / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    sparse = []
    for slots, label in examples:
        index = np.concatenate([*slots, [bias_slot]])
        share = np.concatenate([*(np.full(len(s), SCALE / len(s)) for s in slots), [1.0]])
        places, inverse = np.unique(index, return_inverse=True)
        sparse.append((places, np.bincount(inverse, share), label))
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(sparse)):
            places, values, label = sparse[k]
            w = current(places)
            g = (probability(float(w @ values)) - label) * values
            step = (np.sqrt(n[places] + g * g) - np.sqrt(n[places])) / ALPHA
            z[places] += g - step * w
            n[places] += g * g
    weights = current(np.arange(bias_slot + 1))
    return weights[:-1].astype(np.float32), float(weights[-1])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes | None, words: Words) -> float:
        return probability(margin(self.weights, self.bias, features(text, words)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents (``doc_id``, ``text``) outside the held-out fifth."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        words = Words()
        ordered = rows.sort_values("doc_id")
        examples = [(features(t.encode(), words), y) for t, y in zip(ordered["text"], ordered["label"])]
        weights, bias = train(examples)
        return pd.DataFrame({"weights": [weights.tobytes()], "bias": [bias]})

    parts = (
        labelled_sample(docs, labels, label, sample_rows)
        .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)))
        .groupBy("shard").applyInPandas(shard, "weights binary, bias double")
        .collect()
    )
    if not parts:
        return QualityModel(np.zeros(1 << BITS, np.float32), 0.0)
    mean = np.mean([np.frombuffer(p.weights, np.float32) for p in parts], axis=0)
    return QualityModel(mean, float(np.mean([p.bias for p in parts])))


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    source = docs.select(F.col(key), F.col(text).cast("binary").alias("text"))
    schema = T.StructType([source.schema[0], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = Words(), QualityModel(*shared.value)
        for batch in batches:
            scores = [model.score(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=schema.names)

    return source.mapInArrow(run, schema)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = Words(), QualityModel(*shared.value)
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            yield batch.filter(pa.array([model.score(t.as_py(), words) >= threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, with the fifth of documents never trained on marked."""
    docs = table(spark, folder, "documents")
    scored = score(docs, fit(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
