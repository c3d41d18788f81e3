"""Pack tokenised documents into fixed-length training sequences with little padding.

A document's ids end with a separator id.  Documents longer than a sequence
are cut at multiples of its length, so only their last pieces need packing.
The packing works on the histogram of piece lengths, never on single pieces
(shortest pack first): lengths are placed longest first, each into the packs
with the most room left, and packs of equal content are counted, not listed.
The histogram has at most as many rows as a sequence has tokens, whatever the
corpus size, so this step is small and runs on the driver.

Each pattern then stands for a range of sequences, and for each length in it
for a range of ranks among the pieces of that length.  Pieces are ranked in
parallel buckets of bounded size and joined to those ranges.  Token ids stay
where they were made: only lengths and checksums are stored and shuffled.

A NULL text counts as empty: its document is the separator id alone.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import saved, table
from halyard.llm.vocabulary import encoder, ranks_of_json

LENGTH = 2048
SEPARATOR = 1
BUCKET_ROWS = 50_000  # pieces ranked together


def plan_packs(histogram: Mapping[int, int], room: int = LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """(piece lengths of a pack, number of such packs) for ``histogram`` (length -> pieces).

    A new pack takes as many pieces of its length as fit.
    """
    packs: dict[tuple[int, ...], int] = {}
    free: list[tuple[int, tuple[int, ...]]] = []  # packs by room left, most first

    def add(pack: tuple[int, ...], number: int) -> None:
        if number:
            if pack not in packs:
                heapq.heappush(free, (sum(pack) - room, pack))
            packs[pack] = packs.get(pack, 0) + number

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        grown: list[tuple[tuple[int, ...], int]] = []
        while left and free and -free[0][0] >= length:
            space, pack = heapq.heappop(free)
            number = packs.pop(pack)
            fit = min(-space // length, -(-left // number))
            whole, rest = divmod(left, fit) if left < number * fit else (number, 0)
            grown.append((pack + (length,) * fit, whole))
            if rest:
                grown.append((pack + (length,) * rest, 1))
            add(pack, number - whole - bool(rest))
            left -= whole * fit + rest
        for pack, number in grown:
            add(pack, number)
        fit = room // length
        add((length,) * fit, left // fit)
        add((length,) * (left % fit), int(left % fit > 0))
    return sorted(packs.items())


def slots(packs: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, offset) of every place in every pattern."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for pack, number in packs:
        offset = 0
        for length in pack:
            first = taken.get(length, 0)
            rows.append((length, first, first + number, sequence, offset))
            taken[length] = first + number
            offset += length
        sequence += number
    return rows


def pieces(docs: DataFrame, vocabulary: str, room: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole texts and cut them: (``key``, start, length, ids_crc32, doc_tokens) per piece."""
    ranks = docs.sparkSession.sparkContext.broadcast(ranks_of_json(vocabulary))
    source = docs.select(F.col(key), F.col(text).alias("text"))
    schema = T.StructType([source.schema[0], *(T.StructField(c, T.LongType())
                                               for c in ("start", "length", "ids_crc32", "doc_tokens"))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_to_numpy
        for batch in batches:
            row, start, length, crc, total = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or "", disallowed_special=()), SEPARATOR).astype("<u4")
                for at in range(0, len(ids), room):
                    part = ids[at:at + room]
                    row.append(k)
                    start.append(at)
                    length.append(len(part))
                    crc.append(crc32(part))
                    total.append(len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in (start, length, crc, total))],
                names=schema.names)

    return source.mapInArrow(cut, schema)


def pack(docs: DataFrame, vocabulary: str, room: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    cut = saved(pieces(docs, vocabulary, room, key, text), "packing-pieces")
    histogram = {r.length: r["count"] for r in cut.groupBy("length").count().collect()}
    places = spark.createDataFrame(slots(plan_packs(histogram, room)) or [(0, 0, 0, 0, 0)],
                                   "length long, first long, last long, sequence long, offset long")
    buckets = max(1, sum(histogram.values()) // BUCKET_ROWS)
    dealt = cut.withColumn("bucket", F.pmod(F.xxhash64(key, "start"), F.lit(buckets)))
    group = Window.partitionBy("length", "bucket")
    before = (
        dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n"))
        .drop("n")
    )
    ranked = (
        dealt.withColumn("rank", F.row_number().over(group.orderBy(key, "start", "ids_crc32")) - 1)
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("before"))
    )
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    # The places are bounded by the sequence length, not by the corpus.
    return (
        ranked.join(F.broadcast(places.withColumnRenamed("length", "size")), (F.col("length") == F.col("size")) & inside)
        .select(key, "start", "length", "ids_crc32", "doc_tokens",
                (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
    )


def packed_documents_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all of ``documents`` into sequences of 2048 ids."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(table(spark, folder, "documents"), vocabulary)
