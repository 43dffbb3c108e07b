"""Synthetic tables, streams and workflow logs: properties of the generated rows."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.plans import synth as jobs
from fleetlens.synth.generate import check_template, generate, generate_documents
from fleetlens.synth.template import FIRST_NAMES, LAST_NAMES, TemplateError
from fleetlens.synth.workflow import Step, Workflow, generate_events

NOW = "2026-03-31T00:00:00Z"


@pytest.fixture(scope="module")
def templates(spark, tables):
    return jobs.templates(spark, tables)


@pytest.fixture(scope="module")
def probe(spark, templates):
    return generate(spark, templates["probe_mix"], 20_000, seed=7, now=NOW).cache()


def test_same_rows_for_any_partitioning(spark, templates):
    a = generate(spark, templates["door_audit"], 3000, seed=7, now=NOW, num_partitions=3)
    b = generate(spark, templates["door_audit"], 3000, seed=7, now=NOW, num_partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generate(spark, templates["door_audit"], 3000, seed=8, now=NOW)
    assert a.join(c, ["row_id", "actor"]).count() < 10


def test_numbers_within_bounds(probe):
    stats = probe.agg(
        F.min("n"), F.max("n"), F.countDistinct("n"), F.min("big"), F.max("big"), F.countDistinct("big"),
        F.min("ratio"), F.max("ratio"), F.avg(F.col("ok").cast("int")),
        F.max(F.abs(F.col("ratio") * 10000 - F.round(F.col("ratio") * 10000))),
    ).first()
    assert (stats[0], stats[1], stats[2]) == (1, 6, 6)
    assert (stats[3], stats[4], stats[5]) == (100, 200, 101)
    assert 0.5 <= stats[6] and stats[7] <= 2.5
    assert abs(stats[8] - 0.5) < 0.02
    assert stats[9] < 1e-6
    shares = [r["count"] / 20_000 for r in probe.groupBy("n").count().collect()]
    assert all(abs(s - 1 / 6) < 0.1 / 6 for s in shares)


def test_identifiers_names_and_mixed(probe):
    rows = probe.select("id", "label", "sub", F.schema_of_variant("mixed").alias("t"), F.to_json("mixed").alias("m")).collect()
    uuid = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(uuid.match(r["id"]) for r in rows)
    assert len({r["id"] for r in rows}) == len(rows)
    assert all(re.fullmatch(r"[A-Za-z]{5}", r["label"]) for r in rows)
    assert {r["sub"]["first"] for r in rows} == set(FIRST_NAMES)
    assert {r["sub"]["last"] for r in rows} == set(LAST_NAMES)
    assert all(r["sub"]["copy"] == r["sub"]["first"] for r in rows)
    assert {r["m"] for r in rows} == {'"a"', "3", "4.5", "true"}
    assert {r["t"] for r in rows} == {"STRING", "BIGINT", "DOUBLE", "BOOLEAN"}


def test_counters_and_increments(probe):
    rows = probe.select("row_id", "seq", "seq2", "odo").orderBy("row_id").collect()
    assert all(r["seq"] == 2 * r["row_id"] and r["seq2"] == 2 * r["row_id"] + 1 for r in rows)
    assert rows[0]["odo"] == 1000
    assert all(1 <= b["odo"] - a["odo"] <= 25 for a, b in zip(rows, rows[1:]))


def test_counters_inside_arrays_have_no_gap(spark, tables):
    df = jobs.array_counters(spark, tables)
    assert df.schema["alert"].dataType.simpleString() == "array<struct<alert:bigint,quiet:boolean>>"
    rows = df.orderBy("row_id").collect()
    assert len(rows) == 100_000 and all(r.trip == r.row_id and len(r.stops) == 3 for r in rows)
    assert {len(r.extras) for r in rows} == set(range(11))
    stops = [s for r in rows for s in (*(x.stop for x in r.stops), *(x.stop for x in r.extras), r.last)]
    assert stops == list(range(len(stops)))
    alerts = [a for r in rows for a in r.alert]
    numbered = [a.alert for a in alerts if a.quiet is None]
    assert len(alerts) == 100_000 and numbered == list(range(len(numbered))) and 49_000 < len(numbered) < 51_000
    assert all(a.alert is None for a in alerts if a.quiet)


def test_series_in_nested_arrays_equal_a_loop(spark):
    inner = ["repeat()", "counter('n')"]
    template = {"a": ["repeat(3)", inner], "b": ["random()", ["counter('n')", "counter('n')"], inner], "rise": ["repeat()", "randomIncrementLong('r', 10, 1, 4)"], "c": "counter('n')"}
    few, many = (generate(spark, template, 3000, seed=5, num_partitions=p, increment_block=b) for p, b in ((2, 100), (7, 100_000)))
    rows = few.orderBy("row_id").collect()
    assert rows == many.orderBy("row_id").collect()
    seen = [n for r in rows for n in (*(n for part in (*r.a, *r.b) for n in part), r.c)]
    assert seen == list(range(len(seen)))
    risen = [n for r in rows for n in r.rise]
    assert risen[0] == 10 and {b - a for a, b in zip(risen, risen[1:])} == {1, 2, 3, 4}


def test_series_of_a_table_are_summed_in_one_pass(spark):
    def exchanges(names: str) -> int:
        df = generate(spark, {n: f"randomIncrementLong('{n}', 0, 1, 9)" for n in names}, 1000)
        return df._jdf.queryExecution().optimizedPlan().toString().count("Window")

    assert exchanges("abcdef") == exchanges("a") > 0


def test_arrays(probe, spark, templates):
    rows = probe.select("tags", "pick", "fixed", "note", "const").collect()
    assert all(len(r["tags"]) == 2 and all(re.fullmatch(r"[A-Za-z]{3}", t) for t in r["tags"]) for r in rows)
    assert {tuple(r["pick"]) for r in rows} == {("x",), ("y",), ("z",)}
    assert all(r["fixed"] == ["p", "q"] and r["note"] is None and r["const"] == "plain text" for r in rows)
    seg = generate(spark, templates["trip_segments"], 2000, seed=7).collect()
    sizes = set()
    for r in seg:
        assert len(r["value"]) == 1
        details = r["value"][0]["details"]
        sizes.add(len(details))
        assert all(0 <= d["start"] <= 1000 and 1000 <= d["stop"] <= 2000 and 0 <= d["speed"] <= 130 for d in details)
    assert sizes == set(range(11))


def test_times(spark, templates):
    now = dt.datetime(2026, 3, 31)
    d = generate_documents(spark, {"p": templates["probe_mix"]}, 5000, seed=7, now=NOW).select("p.when", "p.ms").collect()
    assert all(dt.datetime(2026, 3, 1) <= r["when"] <= dt.datetime(2026, 3, 30, 23, 59, 59) and r["when"].microsecond == 0 for r in d)
    assert all(1772323200000 <= r["ms"] <= 1772409600000 and r["ms"] % 1000 == 0 for r in d)
    rel = generate(spark, templates["relative_times"], 5000, seed=7, now=NOW).collect()
    for r in rel:
        assert r["t0"] == now and r["t1"] == now - dt.timedelta(minutes=5)
        assert r["t2"] == int((now + dt.timedelta(hours=2)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        assert r["day"] == now - dt.timedelta(days=1) and r["t1"] <= r["between"] <= r["t0"]


@pytest.mark.parametrize(
    "args,lo,hi",
    [
        ("'2015/05/01T00:00:00'", dt.datetime(2015, 5, 1), dt.datetime(2026, 3, 31)),
        ("'2015/05/01T00:00:00', '2015/05/05T23:59:59'", dt.datetime(2015, 5, 1), dt.datetime(2015, 5, 5, 23, 59, 59)),
        ("'-5_m', '-4_m'", dt.datetime(2026, 3, 30, 23, 55), dt.datetime(2026, 3, 30, 23, 56)),
    ],
)
def test_date_bounds(spark, args, lo, hi):
    rows = generate(spark, {"d": f"date({args})"}, 1000, seed=1, now=NOW).collect()
    assert all(lo <= r["d"] <= hi for r in rows)


def test_stale_template(spark, templates):
    with pytest.raises(TemplateError):
        generate(spark, templates["stale_args"], 10)
    assert check_template(templates["stale_args"], on_error="omit") == ["c", "d"]
    df = generate(spark, templates["stale_args"], 100, on_error="omit")
    assert df.columns == ["row_id", "ok"] and {r["ok"] for r in df.collect()} == {0}
    with pytest.raises(TemplateError):
        generate(spark, {"d": "date('2016/01/01T00:00:00', '2015/01/01T00:00:00')"}, 10)


def test_merge_references_and_custom_kinds(spark, templates):
    rows = generate(spark, templates["door_audit"], 2000, seed=7).collect()
    assert all(r["message"] == f"{r['actor']} {r['action']}" for r in rows)
    merged = generate(spark, {"a": None, "b": "x", "m": "stringMerge('-', this.a, this.b, 'q')"}, 3).collect()
    assert all(r["m"] == "x-'q'" for r in merged)
    same_name = {"x": {"t": "now()", "m": "stringMerge(' ', cur.t)"}, "y": {"t": "plain", "m": "stringMerge(' ', cur.t)"}}
    row = generate(spark, same_name, 1, now=NOW).first()
    assert (row.x.m, row.y.m) == ("2026-03-31T00:00:00.000Z", "plain")
    code = generate(spark, {"code": "badge(4)"}, 50, functions={"badge": jobs.badge_code}).collect()
    assert all(re.fullmatch(r"B-\d{4}", r["code"]) for r in code)


def _workflow(order, steps, freq=1000, vary=False, repeat=True, pause=5000, vary_pause=False, instances=2):
    return Workflow("w", order, freq, vary, repeat, pause, vary_pause, instances, tuple(steps))


def test_shuffled_cycles(spark, templates):
    wf = _workflow("random", [Step(0, ("probe_mix",), 0), Step(1, ("trip_segments",), 0), Step(2, ("relative_times",), 0)])
    log = generate_events(spark, wf, templates, cycles=200, seed=7, start="2026-03-01T00:00:00Z").collect()
    assert len(log) == 2 * 200 * 3
    start = dt.datetime(2026, 3, 1)
    per_cycle = {}
    for r in log:
        assert r["event_time"] == start + dt.timedelta(milliseconds=r["cycle"] * 8000 + r["seq"] * 1000)
        per_cycle.setdefault((r["instance"], r["cycle"]), []).append((r["seq"], r["step"]))
    orders = {tuple(s for _, s in sorted(v)) for v in per_cycle.values()}
    assert all(sorted(o) == [0, 1, 2] for o in orders) and len(orders) == 6
    assert all(r["payload"].startswith("{") or r["payload"].startswith("[") for r in log)


def test_timed_step_and_jitter(spark, templates):
    steps = [Step(0, ("door_audit",), 0), Step(1, ("door_audit",), 0), Step(2, ("probe_mix", "door_audit"), 10000), Step(3, ("door_audit",), 0), Step(4, ("door_audit",), 0)]
    wf = _workflow("sequential", steps, freq=4000, vary=True, pause=15000, vary_pause=True, instances=4)
    log = generate_events(spark, wf, templates, cycles=100, seed=7, start="2026-03-01T00:00:00Z", with_payload=False).collect()
    cycles = {}
    for r in log:
        cycles.setdefault((r["instance"], r["cycle"]), []).append(r)
    assert len(cycles) == 400
    for (inst, cyc), rows in cycles.items():
        rows.sort(key=lambda r: r["seq"])
        assert 7 <= len(rows) <= 9
        assert [r["step"] for r in rows[:2]] == [0, 1] and [r["step"] for r in rows[-2:]] == [3, 4]
        gaps = [(b["event_time"] - a["event_time"]).total_seconds() * 1000 for a, b in zip(rows, rows[1:])]
        assert all(2000 <= g <= 4000 for g in gaps)
        timed = [r for r in rows if r["step"] == 2]
        assert (timed[-1]["event_time"] - timed[0]["event_time"]).total_seconds() < 10
        nxt = cycles.get((inst, cyc + 1))
        if nxt:
            pause = (min(r["event_time"] for r in nxt) - rows[-1]["event_time"]).total_seconds() * 1000
            assert 2000 + 7500 <= pause <= 4000 + 15000
    first = min(r["event_time"] for r in log if r["cycle"] == 0)
    assert first == dt.datetime(2026, 3, 1)


def test_long_timed_step_keeps_the_plan_small(spark, templates):
    def log(duration: int):
        wf = _workflow("sequential", [Step(0, ("door_audit", "probe_mix"), duration)], freq=10, vary=True, instances=1)
        return generate_events(spark, wf, templates, cycles=3, seed=7, with_payload=False)

    short, long = log(50), log(100_000)
    size = lambda df: len(df._jdf.queryExecution().analyzed().toString())
    assert abs(size(long) - size(short)) < 100
    times = [r.event_time for r in long.filter("cycle = 1").orderBy("seq").collect()]
    gaps = {(b - a).total_seconds() * 1000 for a, b in zip(times, times[1:])}
    assert 10_000 < len(times) < 20_000 and gaps == {5, 6, 7, 8, 9, 10}
    assert (times[-1] - times[0]).total_seconds() < 100


def test_union_of_configured_workflows(spark, tables):
    got = {(r["workflow"], r["instance"]): r["n"] for r in jobs.union(spark, tables).groupBy("workflow", "instance").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got[("probe_shuffle", 0)] == 300 and got[("probe_shuffle", 1)] == 300
    assert got[("single_pick", 0)] == 100
    assert all(700 <= got[("badge_user", i)] <= 900 for i in range(4))
    assert not [k for k in got if k[0] == "disabled"]


def test_stream_rows_equal_batch_rows(spark, templates, workdir):
    from fleetlens.streaming.jobs import run_generated
    from fleetlens.synth.generate import generate_stream

    with pytest.raises(TemplateError):
        generate_stream(spark, templates["probe_mix"], 10)
    stream = generate_stream(spark, templates["door_audit"], 200, seed=7)
    run_generated(stream, f"{workdir}/out", f"{workdir}/ckpt", 3)
    got = spark.read.parquet(f"{workdir}/out").drop("timestamp", "batch")
    batch = generate(spark, templates["door_audit"], 600, seed=7).drop("timestamp")
    assert got.count() == 600 and got.exceptAll(batch).count() == 0


def test_custom_kind_can_wrap_a_pandas_udf(spark):
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def plate_text(h: pd.Series) -> pd.Series:
        return h.map(lambda x: f"P-{abs(int(x)) % 10000:04d}")

    kinds = {"plate": lambda draws: plate_text(draws("plate"))}
    a = generate(spark, {"p": "plate()", "n": "integer(1, 3)"}, 500, seed=3, functions=kinds, num_partitions=2)
    b = generate(spark, {"p": "plate()", "n": "integer(1, 3)"}, 500, seed=3, functions=kinds, num_partitions=5)
    rows = a.collect()
    assert all(re.fullmatch(r"P-\d{4}", r["p"]) for r in rows)
    assert a.exceptAll(b).count() == 0
