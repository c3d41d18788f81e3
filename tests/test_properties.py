"""Property tests: digests equal a brute-force serial fold for any rows and any partitioning."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halyard.operators import checksum

ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=30),
        st.one_of(st.none(), st.text(alphabet="ab#é ", max_size=3)),
        st.one_of(st.none(), st.integers(min_value=-5, max_value=5)),
    ),
    max_size=40,
)


def serial(rows, algo):
    c = ""
    for r in rows:
        parts = [str(x) for x in r if x is not None]
        s = c if not parts else c + "#" + "#".join(parts)
        c = hashlib.new(algo, s.encode()).hexdigest()
    return c


def order_key(r):
    return tuple((x is not None, x if x is not None else 0) for x in r)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=6), ranges=st.integers(min_value=1, max_value=9), whole=st.integers(min_value=0, max_value=9))
def test_grouped_chain_matches_serial_fold(spark, rows, parts, ranges, whole):
    df = spark.createDataFrame(rows, "k long, s string, v int").repartition(parts)
    got = checksum.chained_digest(df, F.floor(F.col("k") / 10), ["k"], ["k", "s", "v"], ["md5", "sha1"], ranges, whole)
    want = {}
    for g in {k // 10 for k, _, _ in rows}:
        mine = sorted((r for r in rows if r[0] // 10 == g), key=order_key)
        want[g] = (len(mine), serial(mine, "md5"), serial(mine, "sha1"))
    assert {r["__g"]: (r.records, r.md5, r.sha1) for r in got.collect()} == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=6))
def test_fingerprint_ignores_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, s string, v int")
    a = checksum.fingerprint(df, ["k", "s", "v"]).first()
    b = checksum.fingerprint(df.repartition(parts).orderBy(F.rand(7)), ["k", "s", "v"]).first()
    assert tuple(a) == tuple(b)
    want = sum(
        int(hashlib.md5("#".join("\\N" if x is None else str(x) for x in r).encode()).hexdigest()[:15], 16) for r in rows
    )
    assert (a.records, int(a.fingerprint)) == (len(rows), want)
