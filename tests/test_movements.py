"""Movement jobs and the live state of the fleet against reference SQL and plain loops."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import distance_km, parse_position
from fleetlens.operators.neighbours import with_latest, with_neighbour
from fleetlens.plans import movements, movements_sql
from fleetlens.streaming.fleet_state import STATE_SCHEMA, start_fleet_state
from fleetlens.streaming.silence import current_alerts, start_silence_alerts
from fleetlens.streaming.state import read_current
from tests.conftest import duck, norm, rows_of, sql_rows
from tests.test_streaming import feed


def rounded(rows) -> list:
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in map(norm, r)) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (movements.geofence_visits, movements_sql.GEOFENCE_VISITS_SQL),
        (movements.daily_distance, movements_sql.DAILY_DISTANCE_SQL),
        (movements.trips, movements_sql.TRIPS_SQL),
    ],
    ids=["visits", "distance", "trips"],
)
def test_movements_match_reference_sql(spark, tables, odd_tables, job, sql, which):
    tables_dir = tables if which == "small" else odd_tables
    want = rounded(duck(tables_dir).sql(sql).fetchall())
    assert want and rounded(job(spark, tables_dir).collect()) == want


def test_neighbours_equal_a_loop_for_a_hot_key(spark):
    rng = random.Random(4)
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [("hot" if rng.random() < 0.5 else f"v{rng.randrange(40)}", start + timedelta(seconds=rng.choice([0, 60, rng.randrange(900_000)])), i, rng.choice([None, i])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t timestamp, i long, v long").repartition(4)
    by_key: dict = {}
    for row in sorted(rows, key=lambda r: r[1:3]):
        by_key.setdefault(row[0], []).append(row)
    before = {r[2]: p and (p[2], p[3]) for own in by_key.values() for p, r in zip([None, *own], own)}
    after = {r[2]: n and (n[2], n[3]) for own in by_key.values() for r, n in zip(own, [*own[1:], None])}
    got = with_neighbour(df, ["k"], ["t", "i"], ["i", "v"]).collect()
    assert {r.i: r.previous and tuple(r.previous) for r in got} == before
    got = with_neighbour(df, ["k"], ["t", "i"], ["i", "v"], "next", following=True).collect()
    assert {r.i: r.next and tuple(r.next) for r in got} == after
    latest = {}
    for own in by_key.values():
        for k, row in enumerate(own):
            latest[row[2]] = max((r[3] for r in own[: k + 1] if r[3] is not None), default=None)
    assert {r.i: r.m for r in with_latest(df, ["k"], ["t", "i"], "v", "m").collect()} == latest


def test_positions_and_distances(spark):
    texts = ["52.5,13.4", "-90,180", "90.1,0", "0,-180.5", "1.,2", "1, 2", "a,b", "", None, "+1,-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_position(F.col("t")).alias("p"))
    assert [r.p and tuple(r.p) for r in df.collect()] == [(52.5, 13.4), (-90.0, 180.0), *[None] * 7, (1.0, -2.0)]
    pair = lambda lat, lon: F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon"))
    nowhere = F.lit(None).cast("struct<lat: double, lon: double>")
    assert spark.range(1).select(distance_km(nowhere, pair(1.0, 1.0))).first()[0] is None
    row = spark.range(1).select(distance_km(pair(0.0, 0.0), pair(0.0, 180.0)).alias("half"), distance_km(pair(10.0, 5.0), pair(10.0, 5.0)).alias("none")).first()
    assert row.half == pytest.approx(20015.0868, abs=1e-3) and row.none == 0


@pytest.mark.parametrize("descending", [False, True])
def test_fleet_state_is_the_newest_message_in_any_order(spark, odd_tables, workdir, descending):
    topic = spark.read.parquet(f"{odd_tables}/tracking_topic.parquet")
    if descending:  # the newest records come first, and the last chunk comes twice
        topic = topic.withColumn("arrival", F.timestamp_micros(-F.unix_micros("timestamp")))
    order = "arrival" if descending else "timestamp"
    feed(spark, topic, order, f"{workdir}/src", lambda s: start_fleet_state(s, f"{workdir}/state", f"{workdir}/ckpt"), replay_last=descending)
    assert rows_of(read_current(spark, f"{workdir}/state", STATE_SCHEMA)) == sql_rows(duck(odd_tables), movements_sql.FLEET_STATE_SQL)


def test_first_position_of_a_vehicle_adds_no_distance(spark, tables):
    for job in (movements.daily_distance, movements.trips):
        count = "positions" if job is movements.daily_distance else "messages"
        vehicles = job(spark, tables).groupBy("vehicle_id").agg(F.sum(count).alias("n"), F.sum("distance_km").alias("km"))
        assert vehicles.filter("n = 1 AND km != 0").count() == 0


@pytest.mark.parametrize("descending", [False, True])
def test_silences_are_the_same_in_any_order(spark, odd_tables, workdir, descending):
    topic = spark.read.parquet(f"{odd_tables}/tracking_topic.parquet").withColumn("arrival", F.timestamp_micros((-1 if descending else 1) * F.unix_micros("timestamp")))
    feed(spark, topic, "arrival", f"{workdir}/src", lambda s: start_silence_alerts(s, f"{workdir}/alerts", f"{workdir}/ckpt"), replay_last=descending)
    want = sql_rows(duck(odd_tables), movements_sql.SILENCES_SQL)
    assert want and rows_of(current_alerts(spark, f"{workdir}/alerts")) == want


def test_a_silence_is_raised_while_it_lasts_and_filled_by_late_records(spark, workdir):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    sent = [[("a", 0), ("b", 0), ("b", 24)], [("b", 30)], [("a", 60), ("b", 54)], [("a", 20), ("a", 40)]]
    found = []
    for batch in sent:  # vehicle and hour
        rows = [(None, f'{{"vehicle_id":"{v}"}}'.encode(), "t", 0, 100 * h + ord(v), start + timedelta(hours=h), 0) for v, h in batch]
        schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/src")
        start_silence_alerts(spark.readStream.schema(schema).parquet(f"{workdir}/src"), f"{workdir}/alerts", f"{workdir}/ckpt").awaitTermination()
        hour = lambda t: t and (t - start.replace(tzinfo=None)).total_seconds() / 3600
        found.append([(r.vehicle_id, hour(r.silent_since), hour(r.heard_again)) for r in current_alerts(spark, f"{workdir}/alerts").collect()])
    assert found == [[], [("a", 0, None)], [("a", 0, 60)], []]
