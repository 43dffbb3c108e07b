"""Inputs that are easily lost or changed: late records, payload text and odd times."""

from __future__ import annotations

from datetime import datetime

import pytest

from fleetlens.functions.time import parse_event_time, utc_text
from fleetlens.operators.ingest import decode_tracking
from fleetlens.streaming.jobs import current_counts, start_counts
from pyspark.sql import functions as F

ENVELOPE = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_records_count_once_however_late(spark, workdir):
    def send(partitions):
        rows = [(None, b'{"vehicle_id":"X"}', "t", p, h, datetime(2026, 3, 1, h), 0) for p in partitions for h in range(6)]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{workdir}/topic")

    for partitions in ([0], [1, 0]):  # the second run gets records hours old, and replays
        send(partitions)
        stream = spark.readStream.schema(ENVELOPE).parquet(f"{workdir}/topic")
        start_counts(stream, f"{workdir}/counts", f"{workdir}/checkpoint", name=None).awaitTermination()
    assert {(r["key"], r["count"]) for r in current_counts(spark, f"{workdir}/counts").filter("dimension = 'vehicle'").collect()} == {("X", 12)}


@pytest.mark.parametrize(
    ("payload", "vehicle"),
    [
        ('{"vehicle_id":1.50}', "1.50"),
        ('{"vehicle_id": 1e3, "event":"2"}', "1e3"),
        ('{"vehicle_id":12}', "12"),
        ('{"vehicle_id":true}', "true"),
        ('{"vehicle_id":"1.50"}', "1.50"),
        ('{"vehicle_id":"X"},0] junk', None),
        ('{"vehicle_id":"X"},0', None),
    ],
)
def test_payloads_are_taken_as_written(spark, payload, vehicle):
    row = decode_tracking(spark.createDataFrame([(payload.encode(),)], "value binary")).first()
    assert (row.vehicle_id, row.reason) == (vehicle, None if vehicle else "malformed")


def test_unreadable_times_are_null(spark):
    texts = ["10:15:00", "1772323200000000000", "99999999999999999999", "1772323200000", "2026-03-01 00:00:00", "2026-03-01T00:00:00.000Z", "", None, "soon"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_millis(parse_event_time(F.col("t"))).alias("ms"))
    assert {r.t: r.ms for r in df.collect() if r.ms is not None} == dict.fromkeys(texts[3:6], 1772323200000)


def test_utc_text_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 01:30 happens twice in New York on 1 November 2026.
        found = spark.range(3).select(utc_text(F.timestamp_seconds(F.lit(1793511000) + 3600 * F.col("id"))).alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.t for r in found] == ["2026-11-01 05:30:00", "2026-11-01 06:30:00", "2026-11-01 07:30:00"]
