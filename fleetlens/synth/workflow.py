"""Synthetic event logs from workflows.

A workflow is an ordered list of steps. Each cycle takes its steps in order
(``sequential``), reshuffled (``random``) or picks one (``random-pick-one``).
A step with duration 0 emits each of its templates once; a positive duration
emits randomly chosen templates while the time elapsed since the step began
is below it. A gap of ``event_frequency_ms`` follows every event (uniform in
``[f - f/2, f]`` with jitter on), and ``time_between_repeat_ms`` more follows
every cycle. Each of ``instances`` copies of the workflow runs independently.

The log is computed, not simulated: each (instance, cycle) gives an array of its
events with the gaps after them, event times come from a two-level running sum of
the gaps, and payloads from the compiled templates with the event's own time as
``now``.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.prefix_sums import exclusive_prefix_sums
from fleetlens.synth.draws import draw, pick
from fleetlens.synth.generate import compile_template
from fleetlens.synth.template import TemplateError

ISO_MILLIS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


@dataclass(frozen=True)
class Step:
    index: int
    templates: tuple[str, ...]
    duration_ms: int


@dataclass(frozen=True)
class Workflow:
    name: str
    step_order: str
    event_frequency_ms: int
    vary_event_frequency: bool
    repeat_workflow: bool
    time_between_repeat_ms: int
    vary_repeat_frequency: bool
    instances: int
    steps: tuple[Step, ...]


def read_workflows(steps: DataFrame) -> list[Workflow]:
    """Workflows from a step table (one row per workflow step).

    The step table is configuration: a handful of rows that never grows with
    the data, so it is read on the driver.
    """
    rows = steps.distinct().collect()
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["workflow_name"], []).append(r)
    out = []
    for name in sorted(by_name):
        rs = sorted(by_name[name], key=lambda r: r["step_index"])
        first = rs[0]
        out.append(
            Workflow(
                name=name,
                step_order=first["step_order"] or "sequential",
                event_frequency_ms=int(first["event_frequency_ms"]),
                vary_event_frequency=bool(first["vary_event_frequency"]),
                repeat_workflow=bool(first["repeat_workflow"]),
                time_between_repeat_ms=int(first["time_between_repeat_ms"]),
                vary_repeat_frequency=bool(first["vary_repeat_frequency"]),
                instances=int(first["instances"] if first["instances"] is not None else 1),
                steps=tuple(Step(int(r["step_index"]), tuple(r["templates"] or ()), int(r["duration_ms"])) for r in rs),
            )
        )
    return out


def read_templates(templates: DataFrame) -> dict[str, str]:
    """Template bodies by name (a small configuration table)."""
    return {r["template_name"]: r["body"] for r in templates.collect()}


def _jitter(base: int, vary: bool, h: Column) -> Column:
    if not vary or base <= 0:
        return F.lit(base).cast("bigint")
    return F.lit(base).cast("bigint") - pick(h, base // 2 + 1)


_EVENT = "struct<step:int,template:string,gap:bigint>"


def _step_events(wf: Workflow, step: Step, seed: int, ids: list[Column]) -> Column:
    def gap(i: int | Column) -> Column:
        return _jitter(wf.event_frequency_ms, wf.vary_event_frequency, draw(seed, f"{wf.name}/gap", ids + [F.lit(step.index), F.lit(i)]))

    if step.duration_ms == 0:
        items = [F.struct(F.lit(step.index).alias("step"), F.lit(t).alias("template"), gap(j).alias("gap")) for j, t in enumerate(step.templates)]
        return F.array(*items).cast(f"array<{_EVENT}>")
    if step.duration_ms < 0:
        raise TemplateError(f"workflow {wf.name}: step {step.index} runs forever; give it a duration")
    min_gap = wf.event_frequency_ms - (wf.event_frequency_ms // 2 if wf.vary_event_frequency else 0)
    if min_gap <= 0:
        raise TemplateError(f"workflow {wf.name}: a timed step needs a positive gap between events")
    names = F.array(*[F.lit(t) for t in step.templates])

    def event(i: Column) -> Column:
        chosen = pick(draw(seed, f"{wf.name}/pick", ids + [F.lit(step.index), i]), len(step.templates)) + 1
        return F.struct(F.lit(step.index).alias("step"), F.element_at(names, chosen.cast("int")).alias("template"), gap(i).alias("gap"))

    def until_end(so_far: Column, e: Column) -> Column:
        begins = (so_far["elapsed"] < F.lit(step.duration_ms)).cast("int")
        return F.struct((so_far["elapsed"] + e["gap"]).alias("elapsed"), (so_far["events"] + begins).alias("events"))

    # As many events as the shortest gaps allow; those that would begin after the step's end are cut off.
    most = math.ceil(step.duration_ms / min_gap)
    events = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), event).cast(f"array<{_EVENT}>")
    none = F.struct(F.lit(0).cast("bigint").alias("elapsed"), F.lit(0).alias("events"))
    return F.slice(events, F.lit(1), F.aggregate(events, none, until_end, lambda end: end["events"]))


def _cycle_events(wf: Workflow, seed: int, ids: list[Column]) -> Column:
    per_step = [_step_events(wf, s, seed, ids) for s in wf.steps]
    if wf.step_order == "random":
        keyed = [F.struct(draw(seed, f"{wf.name}/order", ids + [F.lit(s.index)]).alias("k"), ev.alias("events")) for s, ev in zip(wf.steps, per_step)]
        return F.flatten(F.transform(F.array_sort(F.array(*keyed)), lambda x: x["events"]))
    if wf.step_order == "random-pick-one":
        chosen = pick(draw(seed, f"{wf.name}/step", ids), len(per_step)) + 1
        return F.element_at(F.array(*per_step), chosen.cast("int"))
    if wf.step_order != "sequential":
        raise TemplateError(f"workflow {wf.name}: unknown step order {wf.step_order!r}")
    return F.concat(*per_step)


def generate_events(
    spark: SparkSession,
    workflow: Workflow,
    templates: Mapping[str, str],
    *,
    cycles: int,
    seed: int = 0,
    start: dt.datetime | str = "1970-01-01T00:00:00Z",
    with_payload: bool = True,
    cycle_block: int = 1_000,
) -> DataFrame:
    """The event log of one workflow: ``(workflow, instance, cycle, seq, step,
    template, event_time, payload)``.

    A workflow that repeats (or picks one step per cycle) runs ``cycles``
    cycles per instance; one that does not runs one. Values depend only on
    ``(seed, path, instance, cycle, position)``.
    """
    n_cycles = cycles if (workflow.repeat_workflow or workflow.step_order == "random-pick-one") else 1
    instances = max(0, workflow.instances)
    start_ts = F.to_timestamp(F.lit(start)) if isinstance(start, str) else F.lit(start)
    base = spark.range(0, instances * n_cycles).select(
        (F.col("id") / F.lit(n_cycles)).cast("int").alias("instance"), F.pmod(F.col("id"), F.lit(n_cycles)).alias("cycle")
    )
    ids = [F.lit(workflow.name), F.col("instance"), F.col("cycle")]
    events = _cycle_events(workflow, seed, ids)
    pause = (
        _jitter(workflow.time_between_repeat_ms, workflow.vary_repeat_frequency, draw(seed, f"{workflow.name}/pause", ids))
        if workflow.repeat_workflow
        else F.lit(0).cast("bigint")
    )
    # The pause after a cycle is a last item without a template, so that one running sum times all events.
    ending = F.array(F.struct(F.lit(None).cast("int").alias("step"), F.lit(None).cast("string").alias("template"), pause.alias("gap")))
    items = base.select("instance", "cycle", F.posexplode(F.concat(events, ending)).alias("seq", "_e")).withColumn("_offset", F.col("_e.gap"))
    timed = exclusive_prefix_sums(items, ["instance"], ["cycle", "seq"], ["_offset"], block_size=cycle_block)
    rows = timed.filter(F.col("_e.template").isNotNull())
    start_micros = F.unix_micros(start_ts)
    rows = rows.select(
        F.lit(workflow.name).alias("workflow"),
        "instance",
        F.col("cycle").cast("bigint").alias("cycle"),
        F.col("seq").cast("int").alias("seq"),
        F.col("_e.step").alias("step"),
        F.col("_e.template").alias("template"),
        F.timestamp_micros(start_micros + F.col("_offset") * F.lit(1000)).alias("event_time"),
    )
    if not with_payload:
        return rows
    return _with_payload(rows, workflow, templates, seed)


def _with_payload(rows: DataFrame, workflow: Workflow, templates: Mapping[str, str], seed: int) -> DataFrame:
    used = sorted({t for s in workflow.steps for t in s.templates})
    missing = [t for t in used if t not in templates]
    if missing:
        raise TemplateError(f"workflow {workflow.name}: unknown templates {missing}")
    ids = [F.lit(workflow.name), F.col("instance"), F.col("cycle"), F.col("seq")]
    compiled = {t: compile_template(templates[t], seed=seed, ids=ids, now=F.col("event_time")) for t in used}

    advances = {}
    for series in sorted({name for c in compiled.values() for name in c.advanced}):
        by = F.lit(0).cast("bigint")
        for t, c in compiled.items():
            by = F.when(F.col("template") == t, F.lit(c.advanced.get(series, 0)).cast("bigint")).otherwise(by)
        advances[series] = by
    if advances:
        rows = exclusive_prefix_sums(rows.withColumns(advances), ["workflow", "instance"], ["cycle", "seq"], list(advances))

    options = {"timestampFormat": ISO_MILLIS_UTC, "timeZone": "UTC"}
    payload = None
    for t, c in compiled.items():
        text = F.to_json(c.expr, options)
        payload = F.when(F.col("template") == t, text) if payload is None else payload.when(F.col("template") == t, text)
    keep = ["workflow", "instance", "cycle", "seq", "step", "template", "event_time"]
    return rows.select(*keep, payload.alias("payload"))


def generate_all(
    spark: SparkSession,
    workflows: Sequence[Workflow],
    templates: Mapping[str, str],
    *,
    cycles: int,
    seed: int = 0,
    start: dt.datetime | str = "1970-01-01T00:00:00Z",
    with_payload: bool = True,
) -> DataFrame:
    """One event log from several workflows, each with its own instances."""
    logs = [
        generate_events(spark, wf, templates, cycles=cycles, seed=seed, start=start, with_payload=with_payload)
        for wf in workflows
    ]
    if not logs:
        raise TemplateError("no workflows to run")
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log, allowMissingColumns=True)
    return out


def with_step_settings(log: DataFrame, settings: DataFrame, producer: str) -> DataFrame:
    """Add ``topic`` and ``qos`` to every event: what its workflow step sets for sinks of type
    ``producer``, or null where it sets nothing. ``settings`` has workflow_name, step_index,
    producer, topic and qos; other producers' rows don't matter."""
    own = settings.filter(F.col("producer") == producer).groupBy(F.col("workflow_name").alias("workflow"), F.col("step_index").cast("int").alias("step"))
    return log.join(own.agg(F.max("topic").alias("topic"), F.max("qos").alias("qos")), ["workflow", "step"], "left")
