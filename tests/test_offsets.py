"""Ranges of seen offsets against plain sets."""

from __future__ import annotations

import random

from fleetlens.streaming import offsets
from fleetlens.streaming.offsets import RANGES_SCHEMA, each_record_once, merge_ranges, offset_ranges, unseen
from fleetlens.streaming.state import read_current

RECORDS = "topic string, partition int, offset long"


def ids(df) -> list:
    return sorted((r.topic or "", r.partition, r.offset) for r in df.collect())


def test_unseen_records_equal_a_set_difference(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 16)
    rng = random.Random(2)
    draw = lambda n: [(rng.choice(["t", None]), rng.randrange(2), rng.randrange(200)) for _ in range(n)]
    old, new = draw(400), draw(150)
    seen = merge_ranges(offset_ranges(spark.createDataFrame(old, RECORDS)))
    kept = {(r.topic, r.partition, o) for r in seen.collect() for o in range(r.first, r.last + 1)}
    assert kept == set(old)
    starts = sum((t, p, o - 1) not in kept for t, p, o in kept)
    assert seen.count() == starts  # no two ranges touch
    got = ids(unseen(spark.createDataFrame(new, RECORDS), seen))
    assert got and got == sorted((t or "", p, o) for t, p, o in new if (t, p, o) not in kept)


def test_a_whole_replay_adds_no_record_and_no_range(spark, workdir):
    given = []
    step = each_record_once(spark, workdir, lambda records, batch_id: given.append(ids(records)))
    batches = [range(0, 50), range(60, 100), range(50, 60), range(0, 100)]
    sizes = []
    for batch_id, batch in enumerate(batches):
        step(spark.createDataFrame([("t", 0, o) for o in batch], RECORDS), batch_id)
        sizes.append(read_current(spark, workdir, RANGES_SCHEMA).count())
    assert [len(g) for g in given] == [50, 40, 10, 0] and sizes == [1, 2, 1, 1]
    step(spark.createDataFrame([("t", 0, o) for o in batches[2]], RECORDS), 2)  # a batch that runs again gets its rows again
    assert len(given[-1]) == 10


def test_payloads_are_not_shuffled_to_find_replays(spark, workdir):
    schema = f"{RECORDS}, value binary"
    plans, given = [], []

    def handle(records, batch_id):
        plans.append(records._jdf.queryExecution().executedPlan().toString())
        given.append(sorted(((r.partition, r.offset) for r in records.collect()), key=str))

    step = each_record_once(spark, workdir, handle)
    odd = [("t", None, 7, b"x"), ("t", 1, None, b"x"), (None, 0, 7, None)]
    step(spark.createDataFrame([("t", 0, o, b"x") for o in range(50)] + odd, schema), 0)
    step(spark.createDataFrame([("t", 0, o, b"x") for o in (3, 49, 50, 50)] + odd, schema), 1)
    assert len(given[0]) == 53
    assert given[1] == [(0, 50), (0, 50), (1, None)]  # a record without an offset can't be told from others
    assert not any("hashpartitioning" in plan for plan in plans)
