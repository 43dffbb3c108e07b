"""Delivery: records, files, endpoints and fan-out round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.sinks.delivery import FolderClient, fan_out, json_value, publish, read_topic_folder, to_records, write_json, write_routed, write_topic

EVENTS = [
    ("e1", 1772323200000, "BADGE", "ann", "LOGIN", ["Hall A"], {"lat": 1.5, "lon": None}, "héllo \"x\""),
    ("e2", None, "AD", "bob", "EXIT", None, None, None),
]
SCHEMA = "event_uuid string, timestamp bigint, system string, actor string, action string, objects array<string>, location struct<lat:double,lon:double>, message string"


def test_records_round_trip_keep_and_omit_nulls(spark, workdir):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    write_topic(to_records(df, key="event_uuid"), workdir)
    back = {bytes(r["key"]).decode(): json.loads(bytes(r["value"]).decode("utf-8")) for r in read_topic_folder(spark, workdir).collect()}
    assert back["e1"]["message"] == 'héllo "x"' and back["e1"]["location"] == {"lat": 1.5, "lon": None}
    assert back["e2"] == {"event_uuid": "e2", "timestamp": None, "system": "AD", "actor": "bob", "action": "EXIT", "objects": None, "location": None, "message": None}
    omitted = json.loads(df.select(json_value(df, keep_nulls=False).alias("v")).filter("event_uuid = 'e2'").first()["v"])
    assert omitted == {"event_uuid": "e2", "system": "AD", "actor": "bob", "action": "EXIT"}


def test_flattened_records(spark):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    flat = json.loads(df.select(json_value(df, [c for c in df.columns if c != "event_uuid"], flatten=True).alias("v")).first()["v"])
    assert flat == {"timestamp": 1772323200000, "system": "BADGE", "actor": "ann", "action": "LOGIN", "objects[0]": "Hall A", "location.lat": 1.5, "location.lon": None, "message": 'héllo "x"'}


def test_json_files_replay_adds_nothing(spark, workdir):
    df = spark.createDataFrame(EVENTS, SCHEMA).withColumn("day", F.lit("2026-03-01"))
    for _ in range(2):
        write_json(df, workdir, records_per_file=1, partition_by=("day",), batch_id=7)
    write_json(df.limit(1), workdir, partition_by=("day",), batch_id=8)
    back = spark.read.schema(f"{SCHEMA}, day string, batch int").json(workdir)
    assert back.count() == 3
    files = [f for _, _, fs in os.walk(f"{workdir}/day=2026-03-01/batch=7") for f in fs if f.endswith(".json")]
    assert len(files) == 2


def test_publish_routes_per_row(spark, workdir):
    df = spark.createDataFrame([(1, "a", None), (2, None, 1), (3, "b", 0)], "id int, t string, q int")
    publish(df, lambda: FolderClient(workdir), topic="default", qos=2, topic_col="t", qos_col="q", columns=["id"])
    got = sorted((r["topic"], r["qos"], r["payload"]) for r in spark.read.schema("topic string, qos int, payload string").json(workdir).collect())
    assert got == [("a", 2, '{"id":1}'), ("b", 0, '{"id":3}'), ("default", 1, '{"id":2}')]


def test_fan_out_needs_a_sink_and_writes_each(spark, workdir):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    with pytest.raises(ValueError):
        fan_out(df, {})
    fan_out(df, {"a": lambda d: d.write.parquet(f"{workdir}/a"), "b": lambda d: d.write.parquet(f"{workdir}/b")})
    assert spark.read.parquet(f"{workdir}/a").count() == 2 and spark.read.parquet(f"{workdir}/b").count() == 2


def test_routed_records_land_in_their_topics(spark, workdir):
    rows = [("/topic/a", b"k1", b"v1"), ("/topic/b", None, b"v2"), ("/topic/a", b"k3", b"v3")]
    df = spark.createDataFrame(rows, "destination string, key binary, value binary")
    for _ in range(2):
        write_routed(df, workdir, topic_col="destination", batch_id=4)
    back = read_topic_folder(spark, workdir)
    got = sorted((r["topic"], r["route"], bytes(r["value"])) for r in back.collect())
    assert got == [("/topic/a", "_topic_a", b"v1"), ("/topic/a", "_topic_a", b"v3"), ("/topic/b", "_topic_b", b"v2")]


def test_steps_route_their_own_events(spark, tables, workdir):
    from fleetlens.plans import synth

    rows = synth.step_routed(spark, tables, f"{workdir}/endpoint").collect()
    settings = {(r.workflow_name, r.step_index): r for r in spark.read.parquet(f"{tables}/step_producers.parquet").filter("producer = 'mqtt'").collect()}
    assert len({(r.workflow, r.instance, r.cycle, r.seq) for r in rows}) == len(rows) == synth.union(spark, tables).count()
    routes = set()
    for r in rows:
        own = settings.get((r.workflow, r.step))
        assert r.topic == (own.topic if own and own.topic is not None else "/logevent")
        assert r.qos == (own.qos if own and own.qos is not None else 2)
        assert json.loads(r.payload) is not None
        routes.add((r.topic, r.qos))
    assert len(routes) > 1
