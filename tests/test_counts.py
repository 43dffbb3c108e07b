"""Counts, changelogs, boards and count records on a small made-up topic."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens.operators.changelog import count_changelog, latest_by_key, running_count
from fleetlens.operators.counts import bytes_to_count, count_board, count_by, count_feed, count_to_bytes, tracking_counts
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)
MESSAGES = [
    (0, "BMW", "GP1", "GEO-IN"),
    (1, "FORD", "GP1", "SPEED"),
    (2, "BMW", "GP2", "SPEED"),
    (3, None, "GP2", "GEO-OUT"),
    (4, "VAN", "GP1", "SPEED"),
]


def _messages(spark):
    rows = [(o, T0 + dt.timedelta(seconds=o), v, g, e) for o, v, g, e in MESSAGES]
    return spark.createDataFrame(rows, "offset bigint, broker_time timestamp, vehicle_id string, group_id string, event string").withColumn("partition", F.lit(0))


def test_counts_per_dimension(spark):
    df = _messages(spark)
    assert {(r["key"], r["count"]) for r in count_by(df, "vehicle_id").collect()} == {("BMW", 2), ("FORD", 1), ("VAN", 1)}
    got = {(r["dimension"], r["key"], r["count"]) for r in tracking_counts(df).collect()}
    assert ("group", "GP1", 3) in got and ("group", "GP2", 2) in got
    assert {k for d, k, _ in got if d == "event"} == {"GEO-IN", "GEO-OUT", "SPEED"}
    assert ("event", "SPEED", 3) in got


def test_changelog_in_order_and_latest(spark):
    df = _messages(spark)
    log = count_changelog(df, "group_id", ["broker_time", "partition", "offset"], keep=("offset",))
    got = [(r["key"], r["count"]) for r in log.orderBy("offset").collect()]
    assert got == [("GP1", 1), ("GP1", 2), ("GP2", 1), ("GP2", 2), ("GP1", 3)]
    latest = {(r["key"], r["count"]) for r in latest_by_key(log, ["key"], ["broker_time", "partition", "offset"]).collect()}
    assert latest == {("GP1", 3), ("GP2", 2)}


def test_running_count_hot_key_across_blocks(spark):
    # One key spread over many time blocks: counts must still run 1..n.
    rows = [(i, T0 + dt.timedelta(seconds=37 * i), "HOT" if i % 3 else f"K{i % 5}") for i in range(3000)]
    df = spark.createDataFrame(rows, "offset bigint, ts timestamp, key string")
    got = running_count(df, ["key"], ["ts", "offset"], block="1 minute").collect()
    by_key = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        by_key.setdefault(r["key"], []).append(r["count"])
    for counts in by_key.values():
        assert counts == list(range(1, len(counts) + 1))


def test_board_and_feed(spark):
    counts = tracking_counts(_messages(spark))
    keys = spark.createDataFrame([("vehicle", "BMW", 1), ("vehicle", "TOYTA", 2), ("vehicle", "FORD", 3)], "dimension string, key string, position int")
    board = {r["key"]: r["count"] for r in count_board(counts, keys).collect()}
    assert board == {"BMW": 2, "TOYTA": None, "FORD": 1}
    odd = spark.createDataFrame([("vehicle", 'a"b\\c\n', 2)], "dimension string, key string, count bigint")
    import json

    fed = count_feed(odd).first()
    assert fed["destination"] == "/topic/track/byvehicle"
    assert json.loads(fed["payload"]) == {"vehicle": 'a"b\\c\n', "count": 2}


def test_count_bytes_round_trip(spark):
    df = spark.createDataFrame([(258,), (0,), (2**40 + 5,)], "n bigint")
    got = df.select(count_to_bytes(F.col("n")).alias("b")).withColumn("back", bytes_to_count(F.col("b"))).collect()
    assert bytes(got[0]["b"]) == bytes([0, 0, 0, 0, 0, 0, 1, 2])
    assert [r["back"] for r in got] == [258, 0, 2**40 + 5]


def test_only_large_keys_are_counted_in_blocks(spark, monkeypatch):
    from fleetlens.operators import changelog

    rng = random.Random(5)
    times = [None, *(T0 + dt.timedelta(minutes=m) for m in range(6))]
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), rng.choice(times), k) for k in range(300)]
    rows += [("once", None, 300), ("twice", None, 301), ("twice", T0, 302)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, offset long").cache()
    want = rows_of(running_count(df, ["key"], ["ts", "offset"]))
    sizes = df.groupBy("key").count()
    for limit in (1, 100, 1000):
        monkeypatch.setattr(changelog, "LARGE_KEY", limit)
        assert rows_of(running_count(df, ["key"], ["ts", "offset"], sizes=sizes)) == want
