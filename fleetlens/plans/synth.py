"""Synthetic-data jobs driven by the template and workflow tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_work_dir, read_table
from fleetlens.sinks.delivery import deliver, fan_out, json_value, routed_messages, write_json, write_topic
from fleetlens.synth.draws import pick
from fleetlens.synth.generate import generate, generate_documents
from fleetlens.synth.workflow import generate_all, generate_events, read_templates, read_workflows, with_step_settings

TEMPLATES_TABLE = "gen_templates"
ARRAY_TEMPLATES_TABLE = "array_templates"
STEPS_TABLE = "workflow_steps"

SEED = 7
ROWS = 100_000
# Fixed clock for jobs whose output is checked against times derived from now.
FIXED_NOW = "2026-03-31T00:00:00Z"
WORKFLOW_START = "2026-03-01T00:00:00Z"


def templates(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Template bodies by name."""
    return read_templates(read_table(spark, tables_dir, TEMPLATES_TABLE))


def workflows(spark: SparkSession, tables_dir: str):
    """Workflows by name."""
    return {wf.name: wf for wf in read_workflows(read_table(spark, tables_dir, STEPS_TABLE))}


def door_audit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100,000 audit-shaped records from the door_audit template, seed 7."""
    return generate(spark, templates(spark, tables_dir)["door_audit"], ROWS, seed=SEED)


def _probe(spark: SparkSession, tables_dir: str, *names: str, now=None) -> DataFrame:
    t = templates(spark, tables_dir)
    return generate_documents(spark, {n: t[n] for n in names}, ROWS, seed=SEED, now=now)


def numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniform integer, long, double and boolean columns of probe_mix."""
    d = _probe(spark, tables_dir, "probe_mix")
    return d.select("row_id", "probe_mix.n", "probe_mix.big", "probe_mix.ratio", "probe_mix.ok")


def identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UUID and letter identifiers of probe_mix."""
    d = _probe(spark, tables_dir, "probe_mix")
    return d.select("row_id", "probe_mix.id", "probe_mix.label")


def categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed-type picks and first and last names of probe_mix."""
    d = _probe(spark, tables_dir, "probe_mix")
    return d.select("row_id", "probe_mix.mixed", F.col("probe_mix.sub.first").alias("first"), F.col("probe_mix.sub.last").alias("last"))


def times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-time columns of probe_mix and relative_times, with a fixed clock."""
    d = _probe(spark, tables_dir, "probe_mix", "relative_times", now=FIXED_NOW)
    return d.select(
        "row_id", "probe_mix.when", "probe_mix.ms", "relative_times.t0", "relative_times.t1",
        "relative_times.t2", "relative_times.day", "relative_times.between",
    )


def derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies and merges of earlier columns: probe_mix's sub.copy and door_audit's message."""
    d = _probe(spark, tables_dir, "probe_mix", "door_audit")
    return d.select(
        "row_id", F.col("probe_mix.sub.first").alias("first"), F.col("probe_mix.sub.copy").alias("copy"),
        "door_audit.actor", "door_audit.action", "door_audit.message",
    )


def arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated, pick-one and fixed arrays of probe_mix, and trip_segments' array root."""
    d = _probe(spark, tables_dir, "probe_mix", "trip_segments")
    return d.select("row_id", "probe_mix.tags", "probe_mix.pick", "probe_mix.fixed", F.col("trip_segments").alias("segments"))


def counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named counter seq, used twice per row."""
    d = _probe(spark, tables_dir, "probe_mix")
    return d.select("row_id", "probe_mix.seq", "probe_mix.seq2")


def array_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose stops and alerts are numbered by counters inside arrays that vary from row to row."""
    template = read_templates(read_table(spark, tables_dir, ARRAY_TEMPLATES_TABLE))["trip_stops"]
    return generate(spark, template, ROWS, seed=SEED)


def increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The randomly rising series odo."""
    d = _probe(spark, tables_dir, "probe_mix")
    return d.select("row_id", "probe_mix.odo")


def omit_bad_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stale_args template with its unusable fields left out."""
    return generate(spark, templates(spark, tables_dir)["stale_args"], 1000, seed=SEED, on_error="omit")


def badge_code(draws, n) -> Column:
    """A user-defined column kind: ``B-`` and ``n`` digits."""
    digits = [F.lit("0123456789").substr(pick(draws(str(i)), 10) + 1, F.lit(1)) for i in range(int(n))]
    return F.concat(F.lit("B-"), *digits)


def custom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """door_audit with its alphanumeric actors drawn by a user-defined kind of column."""
    return generate(
        spark, templates(spark, tables_dir)["door_audit"], ROWS, seed=SEED, functions={"alphaNumeric": badge_code}
    )


def flattened_publish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """10,000 door_audit records published flattened to one-level JSON, read back."""
    root = target or new_work_dir(spark, "flat-publish")
    records = generate(spark, templates(spark, tables_dir)["door_audit"], 10_000, seed=SEED)
    fields = [c for c in records.columns if c != "row_id"]
    out = records.select(F.col("row_id").cast("string").alias("key"), F.encode(json_value(records, fields, flatten=True), "UTF-8").alias("value"))
    write_topic(out.select(F.encode("key", "UTF-8").alias("key"), "value"), root)
    back = spark.read.parquet(root)
    return back.select(F.col("key").cast("string").cast("bigint").alias("row_id"), F.col("value").cast("string").alias("value"))


def shuffled_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probe_shuffle workflow over 1,000 cycles, steps shuffled per cycle."""
    wf = workflows(spark, tables_dir)["probe_shuffle"]
    return generate_events(spark, wf, templates(spark, tables_dir), cycles=1000, seed=SEED, start=WORKFLOW_START)


def timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The badge_user workflow over 200 cycles: jittered gaps, pauses and a timed step."""
    wf = workflows(spark, tables_dir)["badge_user"]
    log = generate_events(spark, wf, templates(spark, tables_dir), cycles=200, seed=SEED, start=WORKFLOW_START, with_payload=False)
    return log.select("instance", "cycle", "seq", "step", "template", "event_time")


def union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every configured workflow, 100 cycles per instance, as one log."""
    wfs = list(workflows(spark, tables_dir).values())
    log = generate_all(spark, wfs, templates(spark, tables_dir), cycles=100, seed=SEED, start=WORKFLOW_START, with_payload=False)
    return log.select("workflow", "instance", "cycle", "seq", "template", "event_time")


def simulation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All workflows generated once and delivered to a JSON-lines folder and a
    Parquet folder; returns what both sinks hold."""
    root = out_dir or new_work_dir(spark, "simulation")
    wfs = list(workflows(spark, tables_dir).values())
    log = generate_all(spark, wfs, templates(spark, tables_dir), cycles=100, seed=SEED, start=WORKFLOW_START)
    cols = ["workflow", "instance", "cycle", "seq", "event_time", "payload"]
    sinks = {
        "json": lambda df: write_json(df.select(*cols), f"{root}/json"),
        "parquet": lambda df: df.select(*cols).write.mode("overwrite").parquet(f"{root}/parquet"),
    }
    fan_out(log, sinks)
    schema = "workflow string, instance int, cycle bigint, seq int, event_time timestamp, payload string, batch int"
    json_back = spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{root}/json")
    parquet_back = spark.read.parquet(f"{root}/parquet")
    return json_back.select(F.lit("json").alias("sink"), *cols).unionByName(parquet_back.select(F.lit("parquet").alias("sink"), *cols))


def step_routed(spark: SparkSession, tables_dir: str, out_dir: str | None = None, topic: str = "/logevent", qos: int = 2) -> DataFrame:
    """All workflows run, and every event delivered to the endpoint under the topic and quality of
    service that its step sets, each on its own falling back to ``topic`` and ``qos``. Returns
    what has arrived."""
    wfs = list(workflows(spark, tables_dir).values())
    log = generate_all(spark, wfs, templates(spark, tables_dir), cycles=100, seed=SEED, start=WORKFLOW_START)
    routed = with_step_settings(log, read_table(spark, tables_dir, "step_producers"), "mqtt")
    event = ["workflow", "instance", "cycle", "seq", "step", "template"]
    messages = routed_messages(routed, topic=topic, qos=qos, topic_col="topic", qos_col="qos", payload_col="payload", keep=event)
    return deliver(messages, out_dir or new_work_dir(spark, "step-routed"))


def generated_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batches: int = 50) -> DataFrame:
    """door_audit records as an unbounded stream of 1,000 rows per batch,
    stopped after ``batches`` batches; returns every row produced."""
    from fleetlens.streaming.jobs import run_generated
    from fleetlens.synth.generate import generate_stream

    root = out_dir or new_work_dir(spark, "generated-stream")
    stream = generate_stream(spark, templates(spark, tables_dir)["door_audit"], 1000, seed=SEED)
    run_generated(stream, f"{root}/out", f"{root}/checkpoint", batches)
    back = spark.read.parquet(f"{root}/out")
    return back.select("row_id", "timestamp", "system", "actor", "action", "objects", "location", "message")
