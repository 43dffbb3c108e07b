"""Rollups, lateness and segments."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from fleetlens.operators.rollup import drop_late_in_order, split_late, time_rollup
from fleetlens.functions.time import parse_event_time
from fleetlens.plans.audit import repair_rollup, repaired_rollup
from fleetlens.sinks.delivery import read_rollup, write_rollup
from fleetlens.streaming.jobs import run_to_end, start_rollup


def at(h, m, s=0):
    return dt.datetime(2026, 3, 1, h, m, s)


def test_parse_event_time(spark):
    texts = ["2026-03-01T00:17:42.128Z", "2026-03-01 05:48:09", "1774452914923", "", None, "garbage", "2026-03-01T01:00:00+02:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time(F.col("t")).alias("e"))
    got = [r["e"] for r in df.collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 0, 17, 42, 128000)
    assert got[1] == dt.datetime(2026, 3, 1, 5, 48, 9)
    assert got[2] == dt.datetime(2026, 3, 25, 15, 35, 14, 923000)
    assert got[3] is None and got[4] is None and got[5] is None
    assert got[6] == dt.datetime(2026, 2, 28, 23, 0, 0)


def test_split_late_both_ends_included(spark):
    arrival = at(10, 30)
    rows = [(1, at(10, 20)), (2, at(10, 40)), (3, at(10, 19, 59)), (4, at(10, 40, 1)), (5, None)]
    df = spark.createDataFrame([(i, t, arrival) for i, t in rows], "id int, ts timestamp, arrival timestamp")
    on_time, late = split_late(df, "ts", "arrival")
    assert sorted(r["id"] for r in on_time.collect()) == [1, 2]
    assert sorted(r["id"] for r in late.collect()) == [3, 4, 5]


def test_drop_late_matches_one_record_at_a_time(spark):
    rng = random.Random(3)
    rows = []
    t = at(0, 0)
    for i in range(400):
        t += dt.timedelta(seconds=rng.randint(0, 90))
        lag = dt.timedelta(minutes=rng.choice([0, 0, 0, 1, 5, 12, 30]))
        rows.append((i, t, t - lag, rng.choice("ab")))
    df = spark.createDataFrame(rows, "seq int, arrival timestamp, ts timestamp, k string")
    kept = drop_late_in_order(df, "ts", ["arrival", "seq"], block="10 minutes")
    got = sorted(r["seq"] for r in kept.collect())
    want, seen = [], None
    for seq, arrival, ts, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        end = ts.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
        if seen is None or end > seen - dt.timedelta(minutes=10):
            want.append(seq)
        seen = ts if seen is None else max(seen, ts)
    assert got == sorted(want)


def test_stream_rollup_closes_buckets(spark, workdir):
    # Batches: [10:00 a, 10:00 a, 10:30 b], [10:31 a], [10:00 b]; one-minute buckets, ten minutes late.
    batches = [[(at(10, 0), "a"), (at(10, 0), "a"), (at(10, 30), "b")], [(at(10, 31), "a")], [(at(10, 0), "b")]]
    src, out = f"{workdir}/src", f"{workdir}/out"
    outputs = []
    for rows in batches:
        spark.createDataFrame(rows, "ts timestamp, k string").write.mode("append").parquet(src)
        stream = spark.readStream.schema("ts timestamp, k string").parquet(src)
        run_to_end(start_rollup(stream, "ts", ["k"], out, f"{workdir}/ckpt"))
        outputs.append(sorted((r["bucket_start"], r["k"], r["events"]) for r in spark.read.parquet(out).collect()) if _has_files(out) else [])
    # The 10:00 bucket closes once the watermark (newest time minus ten
    # minutes) passes 10:01; Spark may emit it in the no-data batch that ends
    # the first run. It is written once, and the late 10:00 b row is dropped.
    assert outputs[0] in ([], [(at(10, 0), "a", 2)])
    assert outputs[1] == [(at(10, 0), "a", 2)]
    assert outputs[2] == [(at(10, 0), "a", 2)]


def _has_files(path):
    import os

    return os.path.isdir(path) and any(f.endswith(".parquet") for f in os.listdir(path))


def test_segments_round_trip(spark, workdir):
    rows = [(at(5, 59), "x", 3), (at(6, 0), "x", 1), (at(6, 1), "y", 2)]
    rollup = spark.createDataFrame(rows, "bucket_start timestamp, event string, events bigint")
    write_rollup(rollup, workdir)
    back = read_rollup(spark, workdir, "bucket_start timestamp, event string, events bigint, segment string")
    got = sorted((r["segment"], r["bucket_start"], r["event"], r["events"]) for r in back.collect())
    assert got == [(at(5, 0), at(5, 59), "x", 3), (at(6, 0), at(6, 0), "x", 1), (at(6, 0), at(6, 1), "y", 2)]
    hour6 = back.filter(F.col("segment") == F.lit(at(6, 0)))
    assert hour6.count() == 2


def test_time_rollup_null_dimension_is_a_group(spark):
    df = spark.createDataFrame([(at(1, 0, 5), None), (at(1, 0, 50), None), (None, "a")], "ts timestamp, k string")
    got = {(r["bucket_start"], r["k"], r["events"]) for r in time_rollup(df, "ts", ["k"]).collect()}
    assert got == {(at(1, 0), None, 2)}


def test_time_rollup_reads_text_or_millis(spark):
    df = spark.createDataFrame([("2026-03-01T10:00:05Z", 1772359205000, "a"), ("1772359210000", 1772359210000, "a")], "t string, ms bigint, k string")
    by_text = {(r["bucket_start"], r["k"], r["events"]) for r in time_rollup(df, "t", ["k"], ts_format="auto").collect()}
    by_millis = {(r["bucket_start"], r["k"], r["events"]) for r in time_rollup(df, "ms", ["k"], ts_format="millis").collect()}
    assert by_text == by_millis == {(at(10, 0), "a", 2)}


def test_auto_dimensions_keep_types_and_merge_geo(spark):
    from fleetlens.operators.rollup import time_rollup_auto

    rows = [
        (at(9, 0, 1), "WEB", ["a", "b"], {"lat": 1.5, "lon": 2.0, "floor": 3}),
        (at(9, 0, 2), "WEB", ["a", "b"], {"lat": 1.5, "lon": 2.0, "floor": 3}),
        (at(9, 0, 2), "WEB", ["b", "a"], {"lat": 1.5, "lon": 2.0, "floor": 3}),
        (at(9, 0, 3), "WEB", [], {"lat": 1.5, "lon": None, "floor": None}),
        (at(9, 0, 4), "WEB", None, None),
        (None, "AD", None, None),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, system string, objects array<string>, location struct<lat:double,lon:double,floor:int>")
    rolled = time_rollup_auto(df, "ts")
    assert rolled.columns == ["bucket_start", "system", "objects", "location.floor", "geo", "events"]
    got = sorted((tuple(r)[1:] for r in rolled.collect()), key=repr)
    assert got == sorted([("WEB", ["a", "b"], 3, [1.5, 2.0], 2), ("WEB", ["b", "a"], 3, [1.5, 2.0], 1), ("WEB", None, None, None, 2)], key=repr)


def test_repairing_a_stored_rollup_again_changes_nothing(spark, workdir):
    at = lambda hour: dt.datetime(2026, 3, 1, hour, 5, tzinfo=dt.timezone.utc)
    schema = "event_time timestamp, system string, action string"
    live = spark.createDataFrame([(at(1), "a", None), (at(1), "a", None), (at(2), "b", "x")], schema)
    late = spark.createDataFrame([(at(1), "a", None), (at(3), None, "y")], schema)
    write_rollup(time_rollup(live, "event_time", ["system", "action"]), f"{workdir}/live")
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(workdir, "live").rglob("*.parquet")}
    before = files()
    for _ in range(2):
        repair_rollup(late, workdir)
        rows = repaired_rollup(spark, workdir).select(F.hour("segment"), "system", "action", "live_events", "added_events", "events").collect()
        assert sorted(map(tuple, rows)) == [(1, "a", None, 2, 1, 3), (2, "b", "x", 1, 0, 1), (3, None, "y", 0, 1, 1)]
    assert files() == before
    assert sorted(p.name for p in Path(workdir, "late").glob("segment=*")) == ["segment=2026-03-01T01", "segment=2026-03-01T03"]
