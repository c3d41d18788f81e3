"""Table digests for load verification.

Two kinds of digest:

* **Chained** (:func:`chained_digest`): the rows of a group are folded in key order, ``c = hash(concat_ws('#', c, columns...))`` starting
  from the empty text.  This reproduces a serial load check exactly, but a
  hash chain cannot be split: each step needs the previous one.
* **Order-independent** (:func:`fingerprint`): the exact sum of a 60-bit hash
  of every row, a plain aggregation that runs fully in parallel and does not
  depend on row order or storage.

A group is folded whole by one task, after a hash partitioning by group and a
sort that spills to disk.  Only groups of more than :data:`WHOLE_ROWS` rows are
spread over tasks:

1. Their rows are range-partitioned on (group, sort key) - a distributed sort,
   so no task sorts more than its share even when one group holds a third of
   the table - and checkpointed, which fixes each partition's rows and order.
2. A small aggregation finds each partition's first and last group.  A group
   whose rows continue from the previous partition is a *continuation*.
3. One parallel pass folds every group segment that starts in its partition.
4. Continuations are folded partition after partition, each seeded with the
   digest its group reached in the partition before; only that digest travels
   between the steps, and each step reads one partition.

Only integers, dates, decimals and text are hashed; their text forms are the
same on every engine.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.operators.audit import NULL_TEXT

WHOLE_ROWS = 5_000_000  # a group of up to so many rows is folded by one task

_HASHES = {"md5": hashlib.md5, "sha1": hashlib.sha1, "sha256": hashlib.sha256}

# The fold functions below run in Python workers.  Ship this module's code with
# them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chain_text(cols: Sequence[str]) -> Column:
    """The columns joined with '#', NULL columns skipped; NULL when every column is NULL."""
    texts = [F.col(c).cast("string") for c in cols]
    return F.when(F.coalesce(*texts).isNotNull(), F.concat_ws("#", *texts))


def _step(digests: list[str], text: str | None, hashes) -> list[str]:
    parts = digests if text is None else [f"{d}#{text}" for d in digests]
    return [h(s.encode("utf-8")).hexdigest() for h, s in zip(hashes, parts)]


def _out_schema(algos: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("__g", T.LongType()), T.StructField("records", T.LongType())]
        + [T.StructField(a, T.StringType()) for a in algos]
    )


def _fold_segments(algos: Sequence[str], continued: dict[int, int]):
    """mapInArrow body: fold each group segment that starts in its partition.

    Input rows (__p, __g, __t) arrive in partition order.  Rows of the group a
    partition continues (``continued[p]``) are skipped; they are folded later
    with the digest carried from the previous partition.
    """
    hashes = [_HASHES[a] for a in algos]
    blank = ["" for _ in algos]

    def table(done: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), *(pa.string() for _ in algos)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=["__g", "records", *algos])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, count, digests, done = None, 0, blank, []
        for batch in batches:
            for p, g, t in zip(*(column.to_pylist() for column in batch.columns)):
                if p in continued and continued[p] == g:
                    continue
                if count == 0 or g != current:
                    if count:
                        done.append((current, count, *digests))
                    current, count, digests = g, 0, blank
                count += 1
                digests = _step(digests, t, hashes)
            if len(done) >= 4096:
                yield table(done)
                done = []
        if count:
            done.append((current, count, *digests))
        if done:
            yield table(done)

    return fold


def _fold_continuation(group: int, seeds: list[str], algos: Sequence[str]):
    """runJob body: continue ``group``'s chain through one partition from ``seeds``."""
    hashes = [_HASHES[a] for a in algos]

    def fold(rows):
        count, digests = 0, list(seeds)
        for g, t in rows:
            if g != group:
                break  # the continued group comes first in its partition
            count += 1
            digests = _step(digests, t, hashes)
        yield (count, digests)

    return fold


def _split_digest(rows: DataFrame, sort: Sequence[Column], algos: Sequence[str], partitions: int) -> DataFrame:
    """Chained digests of groups too long for one task; ``rows`` hold __g, the sort columns and __t."""
    spark = rows.sparkSession
    ordered = (
        rows.repartitionByRange(partitions, "__g", *sort)
        .sortWithinPartitions("__g", *sort)
        .select(F.spark_partition_id().alias("__p"), "__g", "__t")
        .checkpoint()
    )
    bounds = sorted(
        (r["__p"], r["first"], r["last"])
        for r in ordered.groupBy("__p").agg(F.min("__g").alias("first"), F.max("__g").alias("last")).collect()
    )
    continued = {p: first for (_, _, last), (p, first, _) in zip(bounds, bounds[1:]) if first == last}
    segments = ordered.mapInArrow(_fold_segments(algos, continued), _out_schema(algos))
    if not continued:
        return segments
    segments = segments.checkpoint()
    spanning = sorted(set(continued.values()))
    carry = {r["__g"]: (r["records"], [r[a] for a in algos]) for r in segments.where(F.col("__g").isin(spanning)).collect()}
    rdd = ordered.select("__g", "__t").rdd.map(tuple)
    for p in sorted(continued):
        g = continued[p]
        records, digests = carry[g]
        ((more, digests),) = spark.sparkContext.runJob(rdd, _fold_continuation(g, digests, algos), [p])
        carry[g] = (records + more, digests)
    finished = spark.createDataFrame(
        [(g, records, *digests) for g, (records, digests) in sorted(carry.items())], _out_schema(algos)
    )
    return segments.where(~F.col("__g").isin(spanning)).unionByName(finished)


def chained_digest(
    df: DataFrame,
    group: Column,
    order: Sequence[str],
    cols: Sequence[str],
    algos: Sequence[str] = ("md5",),
    partitions: int | None = None,
    whole_rows: int = WHOLE_ROWS,
) -> DataFrame:
    """Row count and chained digest per group (a bigint ``group`` expression, e.g. a key range).

    Rows are ordered by ``order`` and then by the remaining ``cols``
    (ascending, NULL first), so ties are ordered by value and the result does
    not depend on storage or partitioning.  Returns one row per group:
    ``__g``, ``records`` and one hex digest column per algorithm.  Groups of
    more than ``whole_rows`` rows are spread over tasks, which needs the
    session's checkpoint folder (see the module notes); rows with a NULL group
    form one group, which is never spread.

    ``partitions`` defaults to the session's ``spark.sql.shuffle.partitions``.
    """
    algos = list(algos)
    tie = [c for c in cols if c not in order]
    sort = [F.asc_nulls_first(c) for c in [*order, *tie]]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(group.cast("long").alias("__g"), *order, *tie, chain_text(cols).alias("__t"))
    # At most one group per ``whole_rows`` rows of the table is long.
    sizes = rows.where("__g IS NOT NULL").groupBy("__g").agg(F.count("*").alias("rows"))
    long = [r["__g"] for r in sizes.where(F.col("rows") > whole_rows).select("__g").collect()]
    is_long = F.coalesce(F.col("__g").isin(long), F.lit(False))
    whole = (
        rows.where(~is_long).repartition(n, "__g").sortWithinPartitions("__g", *sort)
        .select(F.lit(0).alias("__p"), "__g", "__t").mapInArrow(_fold_segments(algos, {}), _out_schema(algos))
    )
    return whole.unionByName(_split_digest(rows.where(is_long), sort, algos, n)) if long else whole


def row_text(cols: Sequence[str]) -> Column:
    """A row as text: columns joined with '#', NULL written as ``\\N``."""
    return F.concat_ws("#", *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)) for c in cols])


def row_hash(cols: Sequence[str]) -> Column:
    """The integer whose hex digits are the first 15 of the row text's MD5."""
    return F.conv(F.substring(F.md5(row_text(cols)), 1, 15), 16, 10).cast(T.DecimalType(38, 0))


def fingerprint(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``records`` and ``fingerprint``, the exact decimal sum over rows of :func:`row_hash`."""
    return df.agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(row_hash(cols)), F.lit(0).cast(T.DecimalType(38, 0))).cast(T.DecimalType(38, 0)).alias("fingerprint"),
    )
