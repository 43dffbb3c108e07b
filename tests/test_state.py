"""Versioned state tables: replays change nothing and old versions are dropped."""

from __future__ import annotations

import os

from fleetlens.streaming.state import VersionLog, add_to_totals, read_current, upsert
from tests.conftest import rows_of

SCHEMA = "key string, count bigint"


def test_upsert_overwrites_inserts_and_ignores_replays(spark, workdir):
    log = VersionLog(keep=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1), ("b", 3)]]
    for i, rows in enumerate(batches):
        upsert(spark, spark.createDataFrame(rows, SCHEMA), workdir, ["key"], i, SCHEMA, versions=log)
    want = {("a", 2), ("b", 3), ("c", 1)}
    assert set(rows_of(read_current(spark, workdir, SCHEMA))) == want
    # The last batch delivered again after a failure.
    upsert(spark, spark.createDataFrame(batches[-1], SCHEMA), workdir, ["key"], 2, SCHEMA, versions=log)
    assert set(rows_of(read_current(spark, workdir, SCHEMA))) == want
    assert sorted(d for d in os.listdir(workdir) if d.startswith("v=")) == ["v=1", "v=2"]


def test_totals_add_up_and_replay_is_harmless(spark, workdir):
    log = VersionLog(keep=2)
    for i in range(4):
        add_to_totals(spark, spark.createDataFrame([("a", 1), ("b", i)], SCHEMA), workdir, ["key"], "count", i, SCHEMA, versions=log)
    add_to_totals(spark, spark.createDataFrame([("a", 1), ("b", 3)], SCHEMA), workdir, ["key"], "count", 3, SCHEMA, versions=log)
    assert set(rows_of(read_current(spark, workdir, SCHEMA))) == {("a", 4), ("b", 6)}
    assert sorted(d for d in os.listdir(workdir) if d.startswith("v=")) == ["v=2", "v=3"]


def test_versions_of_earlier_runs_are_kept(spark, workdir):
    upsert(spark, spark.createDataFrame([("a", 1)], SCHEMA), workdir, ["key"], 0, SCHEMA)
    log = VersionLog(keep=1)
    for i in (1, 2):
        upsert(spark, spark.createDataFrame([("a", i + 1)], SCHEMA), workdir, ["key"], i, SCHEMA, versions=log)
    assert sorted(d for d in os.listdir(workdir) if d.startswith("v=")) == ["v=0", "v=2"]
