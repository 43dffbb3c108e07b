"""Batch jobs over the tracking topic.

Each job takes a SparkSession and the folder that holds the tables (one
Parquet file per table) and returns a DataFrame. The common path is:

    read the topic -> decode and validate each payload -> keep one row per
    record id -> count, re-key, roll up, ...

Decoding happens before de-duplication so that the shuffle that removes
replayed records moves only the narrow decoded columns, never whole payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.changelog import count_changelog, latest_by_key, running_count
from fleetlens.operators.counts import (
    DIMENSIONS,
    count_board,
    count_by,
    count_feed,
    count_to_bytes,
    dimension_keys,
    tracking_counts,
)
from fleetlens.operators.ingest import TRACKING_FIELDS, decode_tracking
from fleetlens.operators.rollup import drop_late_in_order, time_rollup, with_late_flag
from fleetlens.operators.transforms import drop_null_records, event_log
from fleetlens.functions.time import parse_event_time
from fleetlens.session import new_work_dir, stage, table_path
from fleetlens.sinks.delivery import (
    count_records,
    format_lines,
    write_routed,
    print_lines,
    read_rollup,
    read_topic_folder,
    write_rollup,
    write_topic,
)
from fleetlens.operators.transforms import check_target
from fleetlens.sources.topic import RECORD_ID, distinct_records, read_topic

TOPIC_TABLE = "tracking_topic"

# Order in which a topic's records are replayed: broker time, then position.
TOPIC_ORDER = ["broker_time", "partition", "offset"]


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracking topic's envelope rows, read from the earliest record."""
    return read_topic(spark, table_path(tables_dir, TOPIC_TABLE))


def decoded_records(
    spark: SparkSession,
    tables_dir: str,
    *,
    strict: bool = True,
    extra: tuple[str, ...] = (),
    fields: tuple[str, ...] = TRACKING_FIELDS,
) -> DataFrame:
    """One row per record id: id, ``extra`` envelope columns, ``reason`` and
    the listed message fields.

    Only the listed fields enter the de-duplication shuffle: a ``distinct``
    groups by every column it sees, so columns left out here are never moved.
    """
    decoded = decode_tracking(topic(spark, tables_dir), strict=strict)
    return distinct_records(decoded.select(*RECORD_ID, *extra, "reason", *fields))


def messages(
    spark: SparkSession,
    tables_dir: str,
    *,
    strict: bool = True,
    extra: tuple[str, ...] = (),
    fields: tuple[str, ...] = TRACKING_FIELDS,
) -> DataFrame:
    """Valid messages, one per record id, with the listed fields."""
    rows = decoded_records(spark, tables_dir, strict=strict, extra=extra, fields=fields)
    return rows.filter(F.col("reason").isNull())


def ordered_messages(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """Valid messages, one per record id, with the broker time as ``broker_time``
    and the listed message fields."""
    decoded = decode_tracking(topic(spark, tables_dir).withColumnRenamed("timestamp", "broker_time"))
    valid = decoded.filter(F.col("reason").isNull()).select(*RECORD_ID, "broker_time", *columns)
    return distinct_records(valid)


def count_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of valid messages per exact vehicle id."""
    return count_by(messages(spark, tables_dir, fields=("vehicle_id",)), "vehicle_id")


def count_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of valid messages per exact group id."""
    return count_by(messages(spark, tables_dir, fields=("group_id",)), "group_id")


def count_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of valid messages per exact event type."""
    return count_by(messages(spark, tables_dir, fields=("event",)), "event")


def all_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per vehicle, group and event from one scan: ``(dimension, key, count)``."""
    return tracking_counts(messages(spark, tables_dir, fields=tuple(f for _, f in DIMENSIONS)))


def strict_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records decoded strictly: partition, offset and the six fields."""
    return messages(spark, tables_dir).select("partition", "offset", *TRACKING_FIELDS)


def strict_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records strict decoding rejects, with the raw value and the reason."""
    decoded = decode_tracking(topic(spark, tables_dir), strict=True)
    rejected = decoded.filter(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason")
    return distinct_records(rejected).select("partition", "offset", "value", "reason")


def lenient_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records decoded leniently (unknown keys ignored): partition, offset and the six fields."""
    return messages(spark, tables_dir, strict=False).select("partition", "offset", *TRACKING_FIELDS)


def scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic from its earliest record, once per record id."""
    return distinct_records(topic(spark, tables_dir))


def keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key and value are both present."""
    rows = drop_null_records(topic(spark, tables_dir)).select(*RECORD_ID, "key", "value")
    return distinct_records(rows).select("partition", "offset", "key", "value")


def rekeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with the key replaced by the payload's vehicle id."""
    rows = messages(spark, tables_dir, extra=("value",), fields=("vehicle_id",))
    return rows.select("partition", "offset", F.col("vehicle_id").alias("new_key"), "value")


def live_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event log the dashboard shows: time, vehicle and event of each message."""
    return event_log(messages(spark, tables_dir, strict=False, fields=("timestamp", "vehicle_id", "event")))


def vehicle_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid message, its vehicle's new running count."""
    valid = stage(ordered_messages(spark, tables_dir, ("vehicle_id",)), "vehicle-messages")
    log = count_changelog(valid, "vehicle_id", TOPIC_ORDER)
    return log.select("key", "partition", "offset", "count")


def dimension_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count updates for vehicle, group and event of every valid message, in topic order:
    ``(dimension, key, partition, offset, broker_time, count)``."""
    valid = ordered_messages(spark, tables_dir, tuple(f for _, f in DIMENSIONS))
    long = stage(dimension_keys(valid, keep=("partition", "offset", "broker_time")), "dimension-messages")
    return running_count(long, ["dimension", "key"], TOPIC_ORDER)


def changelog_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count update as a binary count record and a JSON feed message."""
    log = dimension_changelog(spark, tables_dir)
    fed = count_feed(log)
    return fed.select(
        "dimension", "key", "partition", "offset", "count", "destination", "payload",
        count_to_bytes(F.col("count")).alias("value_bytes"),
    )


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last count update per (dimension, key) of the changelog."""
    log = dimension_changelog(spark, tables_dir)
    # Updates carry absolute running counts, which only rise along the order.
    return latest_by_key(log, ["dimension", "key"], TOPIC_ORDER, rising=True)


def current_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current counts as JSON messages addressed to the three feeds."""
    return count_feed(all_counts(spark, tables_dir)).select("destination", "payload")


def vehicle_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vehicle counts as records: UTF-8 key and an eight-byte big-endian count."""
    counts = count_by_vehicle(spark, tables_dir)
    return counts.select(F.encode(F.col("key"), "UTF-8").alias("key"), count_to_bytes(F.col("count")).alias("value"))


def group_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printable count lines per group: ``'GP1: 3'``."""
    return format_lines(count_by_group(spark, tables_dir), "%s: %d", "key", "count")


def timed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with ``event_time`` read from the payload and the broker time."""
    valid = ordered_messages(spark, tables_dir, ("timestamp", "vehicle_id", "event"))
    return valid.withColumn("event_time", parse_event_time(F.col("timestamp")))


def minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per one-minute bucket of their own time, vehicle and event."""
    return time_rollup(timed_messages(spark, tables_dir), "event_time", ["vehicle_id", "event"])


def event_minute_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per one-minute bucket of their own time and event."""
    return time_rollup(timed_messages(spark, tables_dir), "event_time", ["event"])


def late_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid message flagged late when its own time is more than ten
    minutes from its broker time, or unreadable."""
    flagged = with_late_flag(timed_messages(spark, tables_dir), "event_time", "broker_time", "10 minutes")
    return flagged.select("partition", "offset", "is_late")


def watermarked_rollup(spark: SparkSession, tables_dir: str, lateness: str = "10 minutes") -> DataFrame:
    """Per-minute event counts as a stream read in topic order keeps them:
    records for buckets the watermark has closed are dropped."""
    timed = stage(timed_messages(spark, tables_dir).select(*TOPIC_ORDER, "event_time", "event"), "timed-messages")
    kept = drop_late_in_order(timed, "event_time", TOPIC_ORDER, lateness=lateness)
    return time_rollup(kept, "event_time", ["event"])


def group_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count valid messages per group: print every update of a count as
    ``group: count``, one line per message, store the final counts and return them."""
    root = out_dir or new_work_dir(spark, "group-counts")
    valid = stage(ordered_messages(spark, tables_dir, ("group_id",)), "group-messages")
    count_by(valid, "group_id").withColumnRenamed("key", "group_id").write.mode("overwrite").parquet(root)
    updates = count_changelog(valid, "group_id", TOPIC_ORDER).sortWithinPartitions("key", "count")
    print_lines(updates.select(F.concat(F.col("key"), F.lit(": "), F.col("count").cast("string")).alias("line")))
    return spark.read.parquet(root)


def counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every payload strictly, set rejects apart with their reason and
    keep all-time counts per vehicle, group and event as a current-counts table.

    The decoded records are written once (rejects to ``rejects/``), counts are
    computed from the stored copy and written to ``counts/``, and the counts
    are read back from there.
    """
    root = out_dir or new_work_dir(spark, "tracking-counts")
    stored = _decoded_once(spark, tables_dir, root, fields=tuple(f for _, f in DIMENSIONS))
    stored.filter(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason").write.mode("overwrite").parquet(f"{root}/rejects")
    counts = tracking_counts(stored.filter(F.col("reason").isNull()))
    counts.write.mode("overwrite").parquet(f"{root}/counts")
    return spark.read.parquet(f"{root}/counts")


def rekey_republish(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Re-key valid messages by vehicle and republish them to a separate keyed
    topic; records without a vehicle are dropped. Refuses to write to the
    topic it reads. Returns what the target holds."""
    source = table_path(tables_dir, TOPIC_TABLE)
    root = target or new_work_dir(spark, "rekeyed")
    check_target(source, root)
    rows = messages(spark, tables_dir, extra=("value",), fields=("vehicle_id",)).filter(F.col("vehicle_id").isNotNull())
    records = rows.select(
        F.encode(F.col("vehicle_id"), "UTF-8").alias("key"),
        "value",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    write_topic(records, root)
    return spark.read.parquet(root).select("key", "value", "source_partition", "source_offset")


def segments_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the per-minute event rollup in hourly segments and read it back."""
    root = out_dir or new_work_dir(spark, "tracking-segments")
    write_rollup(event_minute_rollup(spark, tables_dir), root)
    stored = read_rollup(spark, root, "bucket_start timestamp, event string, events bigint, segment string")
    return stored.select("segment", "bucket_start", "event", "events")


def _decoded_once(
    spark: SparkSession, tables_dir: str, root: str, strict: bool = True, fields: tuple[str, ...] = TRACKING_FIELDS
) -> DataFrame:
    """Decode every record once, store the result and return the stored copy.

    The raw payload is kept only for rejected records (valid ones store null
    there), so the stored copy holds the listed fields, not the whole topic.
    """
    decoded = decode_tracking(topic(spark, tables_dir), strict=strict)
    raw_if_rejected = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    decoded = distinct_records(decoded.select(*RECORD_ID, raw_if_rejected, "reason", *fields))
    decoded.write.mode("overwrite").parquet(f"{root}/decoded")
    return spark.read.parquet(f"{root}/decoded")


def strict_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, on_error: str = "reject") -> DataFrame:
    """Decode every payload strictly: rejects are written apart with their
    reason to ``rejects/`` and the valid rows are returned. With
    ``on_error="fail"`` the job stops at the first reject instead."""
    root = out_dir or new_work_dir(spark, "strict-ingest")
    if on_error == "fail":
        from fleetlens.operators.ingest import ingest_json

        rows, _ = ingest_json(topic(spark, tables_dir), on_error="fail")
        return distinct_records(rows).select("partition", "offset", *TRACKING_FIELDS)
    stored = _decoded_once(spark, tables_dir, root)
    stored.filter(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason").write.mode("overwrite").parquet(f"{root}/rejects")
    return stored.filter(F.col("reason").isNull()).select("partition", "offset", *TRACKING_FIELDS)


def late_split_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write on-time and late messages to separate folders (``is_late=false``
    and ``is_late=true``) in one pass and read both back."""
    root = out_dir or new_work_dir(spark, "tracking-late")
    flagged = with_late_flag(timed_messages(spark, tables_dir), "event_time", "broker_time", "10 minutes")
    flagged.write.mode("overwrite").partitionBy("is_late").parquet(root)
    stored = spark.read.schema("partition int, offset bigint, is_late boolean").parquet(root)
    return stored.select("partition", "offset", "is_late")


def count_records_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish per-vehicle counts to a count topic (UTF-8 key, 8-byte count)
    and return what the topic holds."""
    root = target or new_work_dir(spark, "vehicle-counts")
    write_topic(count_records(count_by_vehicle(spark, tables_dir)), root)
    return read_topic_folder(spark, root).select("key", "value")


def feed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver each current count as a JSON message to its feed (a topic per
    destination) and return what the feeds hold as ``(destination, payload)``."""
    root = out_dir or new_work_dir(spark, "count-feeds")
    messages = current_feed(spark, tables_dir)
    records = messages.select("destination", F.lit(None).cast("binary").alias("key"), F.encode("payload", "UTF-8").alias("value"))
    write_routed(records, root, topic_col="destination")
    received = read_topic_folder(spark, root)
    return received.select(F.col("topic").alias("destination"), F.col("value").cast("string").alias("payload"))


def console_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the per-group count lines, print them to the console and return them."""
    lines = stage(group_count_lines(spark, tables_dir), "group-count-lines")
    print_lines(lines)
    return lines


def changelog_feed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every count update twice: as a binary record keyed by the key
    with an 8-byte count to a count topic, and as a JSON message routed to
    its dimension's feed topic. The updates are computed once and stored first; both
    deliveries read the stored copy, which is returned."""
    root = out_dir or new_work_dir(spark, "changelog-feed")
    changelog_feed(spark, tables_dir).write.mode("overwrite").parquet(f"{root}/updates")
    updates = spark.read.parquet(f"{root}/updates")
    write_topic(updates.select(F.encode("key", "UTF-8").alias("key"), F.col("value_bytes").alias("value")), f"{root}/counts")
    feed = updates.select("destination", F.encode("key", "UTF-8").alias("key"), F.encode("payload", "UTF-8").alias("value"))
    write_routed(feed, f"{root}/feeds", topic_col="destination")
    return updates


def board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard board from all-time counts: one row per configured cell
    (dimension, key, position) with its count, null when the key is unseen."""
    keys = spark.read.parquet(table_path(tables_dir, "dashboard_keys"))
    return count_board(all_counts(spark, tables_dir), keys).select("dimension", "key", "position", "count")


def rekey_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Re-key every valid message by its vehicle id and write it to a separate
    topic (refusing the topic it reads); returns what the target holds as
    ``(partition, offset, new_key, value)``."""
    source = table_path(tables_dir, TOPIC_TABLE)
    root = target or new_work_dir(spark, "rekey")
    check_target(source, root)
    out = rekeyed(spark, tables_dir)
    write_topic(out, root)
    return spark.read.parquet(root).select("partition", "offset", "new_key", "value")
