"""Jobs over audit events (nested records written by an event simulator's sinks).

Repeated deliveries of an event are identical rows, so ``distinct()`` on its id
and the columns a job needs gives one row per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import millis_time, utc_text
from fleetlens.operators.counts import count_by
from fleetlens.operators.neighbours import with_neighbour
from fleetlens.operators.prefix_sums import exclusive_prefix_sums
from fleetlens.operators.rollup import drop_late_in_order, time_rollup, time_rollup_auto, with_late_flag
from fleetlens.operators.transforms import flatten
from fleetlens.session import new_work_dir, read_table, stage
from fleetlens.sinks.delivery import (
    deliver,
    fan_out,
    read_rollup,
    read_topic_folder,
    routed_messages,
    to_records,
    write_json,
    write_rollup,
    write_topic,
)

AUDIT_TABLE = "audit_events"

# Columns of an audit event, in table order.
AUDIT_COLUMNS = ["event_uuid", "timestamp", "system", "actor", "action", "objects", "location", "message", "received_at"]
AUDIT_SCHEMA = (
    "event_uuid string, timestamp bigint, system string, actor string, action string, objects array<string>, "
    "location struct<lat:double,lon:double>, message string, received_at timestamp"
)


def audit_events(spark: SparkSession, tables_dir: str, columns: Sequence[str] = AUDIT_COLUMNS[1:]) -> DataFrame:
    """Audit events, one row per distinct event, with their id and ``columns``. Copies are removed
    after other columns are, so name the few that a job needs."""
    return read_table(spark, tables_dir, AUDIT_TABLE).select("event_uuid", *columns).distinct()


def login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login events per exact actor text."""
    events = audit_events(spark, tables_dir, ["actor", "action"])
    return count_by(events, "actor", where=F.col("action") == "LOGIN", key_name="actor", count_name="logins")


def _timed(events: DataFrame) -> DataFrame:
    return events.withColumn("event_time", millis_time(F.col("timestamp")))


def late_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event flagged late when its send time is more than ten minutes from arrival."""
    flagged = with_late_flag(_timed(audit_events(spark, tables_dir, ["timestamp", "received_at"])), "event_time", "received_at", "10 minutes")
    return flagged.select("event_uuid", "is_late")


def late_split_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write on-time and late events to separate folders (``is_late=false`` and
    ``is_late=true``) in one pass, and read both back as ``(event_uuid, is_late)``."""
    root = out_dir or new_work_dir(spark, "late-split")
    flagged = with_late_flag(_timed(audit_events(spark, tables_dir)), "event_time", "received_at", "10 minutes")
    flagged.drop("event_time").write.mode("overwrite").partitionBy("is_late").parquet(root)
    stored = spark.read.schema(f"{AUDIT_SCHEMA}, is_late boolean").parquet(root)
    return stored.select("event_uuid", "is_late")


def minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per one-minute bucket of send time, system and action."""
    return time_rollup(_timed(audit_events(spark, tables_dir, ["timestamp", "system", "action"])), "event_time", ["system", "action"])


def rollup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the minute rollup in hourly segments and read it back."""
    root = out_dir or new_work_dir(spark, "audit-rollup")
    write_rollup(minute_rollup(spark, tables_dir), root)
    stored = read_rollup(spark, root, "bucket_start timestamp, system string, action string, events bigint, segment string")
    return stored.select("segment", "bucket_start", "system", "action", "events")


def repair_rollup(late: DataFrame, store: str) -> None:
    """Add the counts of all ``late`` events to a store of hourly segments, beside the live counts.

    Live files are never touched. Only segments with late events are written, and a repeated
    run writes the same counts in the same place.
    """
    write_rollup(time_rollup(late, "event_time", ["system", "action"]), f"{store}/late")


def backfill_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the rollup of the events that arrived within ten minutes, as a live job would, then
    repair it with all others. Returns the store: what was counted live and what was added."""
    store = out_dir or new_work_dir(spark, "repaired-rollup")
    timed = _timed(audit_events(spark, tables_dir)).filter("event_time IS NOT NULL")
    events = with_late_flag(timed, "event_time", "received_at", "10 minutes").select("event_time", "system", "action", "is_late")
    write_rollup(time_rollup(events.filter("NOT is_late"), "event_time", ["system", "action"]), f"{store}/live")
    repair_rollup(events.filter("is_late"), store)
    return repaired_rollup(spark, store)


def repaired_rollup(spark: SparkSession, store: str) -> DataFrame:
    """Each bucket of a repaired store with its ``live_events``, ``added_events`` and ``events``, their sum."""
    schema = "bucket_start timestamp, system string, action string, events bigint, segment string"
    none = F.lit(0).cast("bigint")
    live = read_rollup(spark, f"{store}/live", schema).withColumns({"live_events": F.col("events"), "added_events": none})
    late = read_rollup(spark, f"{store}/late", schema).withColumns({"live_events": none, "added_events": F.col("events")})
    sums = [F.sum(c).alias(c) for c in ("live_events", "added_events", "events")]
    return live.unionByName(late).groupBy("segment", "bucket_start", "system", "action").agg(*sums)


def step_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which step (system and action) directly follows which in the events of an actor: how often,
    in what share of the first step's cases, and after how many milliseconds in the median.

    The median is exact. Gaps are counted by length and ranked by running sums over blocks of
    lengths, so a pair with most of the events is not collected anywhere.
    """
    events = _timed(audit_events(spark, tables_dir)).filter("timestamp IS NOT NULL AND actor IS NOT NULL")
    steps = stage(events.select("actor", "event_time", "event_uuid", "system", "action"), "actor-steps")
    followed = with_neighbour(steps, ["actor"], ["event_time", "event_uuid", "system", "action"], ["event_time", "system", "action"], "next", following=True)
    pair = F.struct("system", "action", F.col("next.system").alias("next_system"), F.col("next.action").alias("next_action"))
    gap = F.unix_millis("next.event_time") - F.unix_millis("event_time")
    lengths = stage(followed.filter("next IS NOT NULL").groupBy(pair.alias("pair"), gap.alias("gap")).agg(F.count("*").alias("events")), "step-gaps")

    ranked = exclusive_prefix_sums(lengths.withColumn("rank", F.col("events")), ["pair"], ["gap"], ["rank"])
    totals = lengths.groupBy("pair").agg(F.sum("events").alias("transitions"))

    def gap_at(rank: str):
        return F.max(F.when(F.expr(f"rank <= {rank} AND {rank} < rank + events"), F.col("gap")))

    median = (gap_at("(transitions - 1) div 2") + gap_at("transitions div 2")) / 2
    measured = ranked.join(totals, "pair").groupBy("pair", "transitions").agg(median.alias("median_gap_ms"))
    of_step = F.sum("transitions").over(Window.partitionBy("system", "action"))
    return measured.select("pair.*", "transitions", "median_gap_ms").select(
        "system", "action", "next_system", "next_action", "transitions", (F.col("transitions") / of_step).alias("share"), "median_gap_ms"
    )


def watermarked_rollup(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """The minute rollup a stream read in arrival order keeps under a
    ten-minute watermark: events for closed buckets are dropped."""
    timed = _timed(audit_events(spark, tables_dir, ["timestamp", "received_at", "system", "action"])).select("received_at", "event_uuid", "event_time", "system", "action")
    kept = drop_late_in_order(stage(timed, "timed-audit"), "event_time", ["received_at", "event_uuid"], lateness=lateness)
    return time_rollup(kept, "event_time", ["system", "action"])


FLAT_COLUMNS = [c for c in AUDIT_COLUMNS if c != "event_uuid"]


def flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event as a map from leaf path to the leaf's JSON text."""
    events = audit_events(spark, tables_dir)
    return flatten(events, FLAT_COLUMNS).select("event_uuid", "flat")


def auto_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollup over everything that an event says: system, actor, action, objects, message
    and place, the last as one pair of latitude and longitude."""
    events = audit_events(spark, tables_dir)
    return time_rollup_auto(events, "timestamp", exclude=("event_uuid", "received_at"), ts_format="millis")


def records_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish events as keyed UTF-8 JSON records and read them back as text."""
    root = target or new_work_dir(spark, "audit-records")
    write_topic(to_records(audit_events(spark, tables_dir), key="event_uuid", keep_nulls=True), root)
    back = read_topic_folder(spark, root)
    return back.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def files_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, records_per_file: int = 1000) -> DataFrame:
    """Write events as JSON lines in folders per UTC day of arrival and read them back."""
    root = out_dir or new_work_dir(spark, "audit-files")
    events = audit_events(spark, tables_dir)
    day = utc_text(F.col("received_at")).substr(1, 10).cast("date")
    write_json(events.withColumn("day", day), root, records_per_file=records_per_file, partition_by=("day",))
    back = spark.read.schema(f"{AUDIT_SCHEMA}, day date, batch int").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(root)
    return back.select("day", *AUDIT_COLUMNS)


def fanout_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver every event to a JSON-lines folder and a Parquet folder from
    one read, then read both back as ``(sink, event_uuid)``."""
    root = out_dir or new_work_dir(spark, "audit-fanout")
    sinks = {
        "json": lambda df: write_json(df, f"{root}/json"),
        "parquet": lambda df: df.write.mode("overwrite").parquet(f"{root}/parquet"),
    }
    fan_out(audit_events(spark, tables_dir), sinks)
    json_back = spark.read.schema(f"{AUDIT_SCHEMA}, batch int").json(f"{root}/json")
    parquet_back = spark.read.parquet(f"{root}/parquet")
    return json_back.select(F.lit("json").alias("sink"), "event_uuid").unionByName(
        parquet_back.select(F.lit("parquet").alias("sink"), "event_uuid")
    )


def routed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send every event to an endpoint: topic ``audit/<system>`` per row
    (``audit/unknown`` without a system), quality of service 2 for logins and
    1 otherwise. Returns what has arrived there as ``(topic, qos, payload)``."""
    root = out_dir or new_work_dir(spark, "audit-routed")
    events = audit_events(spark, tables_dir)
    routed = events.withColumns(
        {
            "_topic": F.concat(F.lit("audit/"), F.lower(F.col("system"))),
            "_qos": F.when(F.col("action") == "LOGIN", F.lit(2)),
        }
    )
    messages = routed_messages(
        routed,
        topic="audit/unknown",
        qos=1,
        topic_col="_topic",
        qos_col="_qos",
        columns=AUDIT_COLUMNS,
    )
    return deliver(messages, root)
