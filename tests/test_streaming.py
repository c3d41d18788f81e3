"""Streaming jobs: duplicates, late rows, batch splits and restarts."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halyard.plans import film_text as ft
from halyard.sources.schemas import IOT_SCHEMA
from halyard.streaming.control import stop_between_batches
from halyard.streaming import device_status, film_text_sync, iot_country_co2, version_log
from halyard.streaming.version_log import VersionLog


def _write_feed(folder: str, batches: list[pa.Table]) -> None:
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 1000
    for i, table in enumerate(batches):
        path = os.path.join(folder, f"{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (stamp + i * 10, stamp + i * 10))


def _reading(device, ts, cn, co2):
    row = {f.name: None for f in IOT_SCHEMA.fields}
    row.update(device_id=device, timestamp=ts, cn=cn, c02_level=co2)
    return row


def _readings_table(rows):
    schema = pa.schema([(f.name, pa.int64() if f.dataType.typeName() == "long" else
                         pa.float64() if f.dataType.typeName() == "double" else pa.string()) for f in IOT_SCHEMA.fields])
    return pa.Table.from_pylist(rows, schema=schema)


def test_iot_stream_counts_each_reading_once_across_restarts(spark, tmp_out):
    # Made-up readings: re-sends in later files, a late reading, NULL country and CO2.
    batches = [
        [_reading(1, 1000, "A", 900), _reading(2, 1000, "A", 1100), _reading(3, 1000, None, None)],
        [_reading(1, 1000, "A", 900), _reading(4, 5000, "B", 1000)],
        [_reading(5, 10, "B", 1200), _reading(2, 1000, "A", 1100), _reading(3, 1000, None, None)],
    ]
    feed, out, ckpt = f"{tmp_out}/feed", f"{tmp_out}/out", f"{tmp_out}/ckpt"
    _write_feed(feed, [_readings_table(b) for b in batches[:2]])
    iot_country_co2.start(spark, feed, out, ckpt).awaitTermination()
    first = {r.cn: (r.readings, r.avg_co2) for r in iot_country_co2.result(spark, out).collect()}
    assert first == {"A": (2, 1000.0), None: (1, None), "B": (1, 1000.0)}
    stamp = time.time()
    path = os.path.join(feed, "0002.parquet")
    pq.write_table(_readings_table(batches[2]), path)
    os.utime(path, (stamp, stamp))
    iot_country_co2.start(spark, feed, out, ckpt).awaitTermination()
    final = {r.cn: (r.readings, r.avg_co2) for r in iot_country_co2.result(spark, out).collect()}
    assert final == {"A": (2, 1000.0), None: (1, None), "B": (2, 1100.0)}


def _change(op, old=(None, None, None), new=(None, None, None), seq=0):
    return {"seq": seq, "op": op, "old_film_id": old[0], "old_title": old[1], "old_description": old[2],
            "new_film_id": new[0], "new_title": new[1], "new_description": new[2]}


def _changes_table(rows):
    schema = pa.schema([("seq", pa.int64()), ("op", pa.string()), ("old_film_id", pa.int64()), ("old_title", pa.string()),
                        ("old_description", pa.string()), ("new_film_id", pa.int64()), ("new_title", pa.string()),
                        ("new_description", pa.string())])
    return pa.Table.from_pylist(rows, schema=schema)


def test_film_text_stream_applies_changes_once_in_order(spark, tmp_out):
    start = spark.createDataFrame([(1, "A", "x"), (2, "B", None), (3, "C", "z")], "film_id long, title string, description string")
    batches = [
        [_change("insert", new=(10, "NEW", "n"), seq=1), _change("update", (1, "A", "x"), (1, "A", "X"), seq=2)],
        [_change("update", (2, "B", None), (2, "B", "restored"), seq=3), _change("update", (10, "NEW", "n"), (20, "NEW", "n"), seq=4)],
        [_change("delete", (3, "C", "z"), seq=5), _change("delete", (99, "?", None), seq=6), _change("update", (1, "A", "X"), (5, "A", "X"), seq=7)],
    ]
    feed, table, ckpt = f"{tmp_out}/feed", f"{tmp_out}/table", f"{tmp_out}/ckpt"
    _write_feed(feed, [_changes_table(b) for b in batches])
    film_text_sync.initialize(start, table)
    q = film_text_sync.start(spark, feed, table, ckpt, trigger_once_available=False)
    stop_between_batches(q, spark)
    film_text_sync.start(spark, feed, table, ckpt).awaitTermination()
    film_text_sync.start(spark, feed, table, ckpt).awaitTermination()  # nothing new: no change
    got = sorted(tuple(r) for r in film_text_sync.current(spark, table).collect())
    # The change from NULL to 'restored' is missed by the NULL-blind test.
    assert got == [(2, "B", None), (5, "A", "X"), (20, "NEW", "n")]
    batch = spark.createDataFrame([_change("update", (2, "B", None), (2, "B", "restored"))], ft.CHANGE_SCHEMA)
    safe = sorted(tuple(r) for r in ft.apply_changes(start, batch, null_safe=True).collect())
    assert safe == [(1, "A", "x"), (2, "B", "restored"), (3, "C", "z")]


def test_version_log_shows_whole_versions_only(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(version_log, "SHARE", 1e9)  # nothing is merged
    log = VersionLog(spark, f"{tmp_out}/table", lambda base, changes: base.union(changes.select("k")))
    rows = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k long")
    content = lambda **at: sorted(r.k for r in log.read(**at).collect())
    with pytest.raises(FileNotFoundError):
        log.read()
    log.write_base(rows(*range(100, 2000)), 0)
    log.append(rows(1), 1)
    log.append(rows(), 2)  # a version may be empty
    log.append(rows(3), 3)
    log.append(rows(3), 3)  # a replayed version replaces itself
    assert content()[:3] == [1, 3, 100] and content(up_to=2)[:2] == [1, 100] and content(up_to=0)[0] == 100
    # Versions whose writing was cut short: their folders lack the mark of completion.
    os.remove(f"{tmp_out}/table/changes/version=3/_SUCCESS")
    rows(4).write.parquet(f"{tmp_out}/table/base/version=3")
    os.remove(f"{tmp_out}/table/base/version=3/_SUCCESS")
    assert content()[:2] == [1, 100]


def test_version_log_merges_changes_and_keeps_what_others_wrote(spark, tmp_out):
    merge = lambda base, changes: base.union(changes.select("k"))
    rows = lambda *keys: spark.createDataFrame([(k,) for k in keys], "k long")
    first = VersionLog(spark, f"{tmp_out}/table", merge)
    first.write_base(rows(0), 0)
    first.append(rows(1), 1)  # as large as the base, so it is merged at once
    assert first.base() == 1 and first.changes(1) == []
    later = VersionLog(spark, f"{tmp_out}/table", merge)
    for version in range(2, 6):
        later.append(rows(version), version)
        assert sorted(r.k for r in later.read().collect()) == list(range(version + 1))
    # The base before the last one stays for readers and for a replay of the last version; so do all versions of the other run.
    assert sorted(os.listdir(f"{tmp_out}/table/base")) == [f"version={v}" for v in (0, 1, 4, 5)]
    later.append(rows(5), 5)
    assert sorted(r.k for r in later.read().collect()) == list(range(6))


def test_film_text_stream_gives_one_table_for_any_batch_size(spark, tmp_out):
    start = spark.createDataFrame([(1, "A", "x"), (2, "B", "y")], "film_id long, title string, description string")
    steps = [
        _change("insert", new=(10, "NEW", "n"), seq=1), _change("update", (10, "NEW", "n"), (20, "NEW", "m"), seq=2),
        _change("update", (1, "A", "x"), (5, "A", "X"), seq=3), _change("delete", (5, "A", "X"), seq=4),
        _change("delete", (2, "B", "y"), seq=5), _change("insert", new=(2, "B2", "z"), seq=6),
    ]
    for size in (1, 2, 6):
        base = f"{tmp_out}/{size}"
        _write_feed(f"{base}/feed", [_changes_table([step]) for step in steps])
        film_text_sync.initialize(start, f"{base}/table")
        film_text_sync.start(spark, f"{base}/feed", f"{base}/table", f"{base}/ckpt", files_per_batch=size).awaitTermination()
        assert sorted(tuple(r) for r in film_text_sync.current(spark, f"{base}/table").collect()) == [(2, "B2", "z"), (20, "NEW", "m")]


def test_device_status_keeps_the_latest_reading_for_any_batch_size(spark, tmp_out):
    # Made-up readings: the newest of device 1 comes first and lacks a value, one of device 2 is sent again.
    batches = [
        [_reading(1, 50, "A", None), _reading(2, 10, "A", 5)],
        [_reading(1, 40, "A", 7), _reading(2, 20, "B", 6)],
        [_reading(2, 20, "B", 6), _reading(3, 1, None, 1)],
    ]
    for size in (1, 3):
        base = f"{tmp_out}/{size}"
        _write_feed(f"{base}/feed", [_readings_table(b) for b in batches])
        device_status.start(spark, f"{base}/feed", f"{base}/table", f"{base}/ckpt", files_per_batch=size).awaitTermination()
        found = device_status.current(spark, f"{base}/table").select("device_id", "timestamp", "cn", "c02_level").collect()
        assert sorted(map(tuple, found)) == [(1, 50, "A", None), (2, 20, "B", 6), (3, 1, None, 1)]
