"""Structured Streaming jobs: live counts, changelogs, rollups and staging.

Every job takes a streaming DataFrame (from :func:`fleetlens.sources.read_topic`
with ``streaming=True``, or any other stream with the right columns), a
checkpoint folder and an output folder, and returns the started
``StreamingQuery``. Checkpoints make each job resume where it stopped: state,
source offsets and the batch ids of ``foreachBatch`` survive a restart.

A record counts once, however late it arrives. Live counts, the board and the changelog
know the records they have seen as ranges of offsets (:mod:`fleetlens.streaming.offsets`).
Rollups keep the ids of rows in open buckets. The other jobs drop replays by the record's id
(topic, partition and offset; or the event's id), which their state keeps for as long as the
checkpoint lives; use the RocksDB state store for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.operators.changelog import running_count
from fleetlens.operators.counts import DIMENSIONS, bytes_to_count, count_feed, count_to_bytes, dimension_keys
from fleetlens.operators.ingest import TRACKING_FIELDS, decode_tracking, with_ingestion_time
from fleetlens.operators.rollup import stream_time_rollup
from fleetlens.operators.transforms import tokenize
from fleetlens.sinks.delivery import print_lines, write_counts
from fleetlens.sources.topic import RECORD_ID
from fleetlens.streaming.offsets import each_record_once
from fleetlens.streaming.state import VersionLog, add_to_totals, read_current, rewritten, upsert

COUNTS_SCHEMA = "dimension string, key string, count bigint"


def _start(writer, checkpoint: str, name: str | None, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def all_messages(envelope_stream: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid tracking messages of a topic (a stream or a batch of one), those of repeated records too."""
    decoded = decode_tracking(envelope_stream.withColumnRenamed("timestamp", "broker_time"))
    return decoded.filter(F.col("reason").isNull()).select(*RECORD_ID, "broker_time", *extra, *TRACKING_FIELDS)


def unique_messages(envelope_stream: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Valid tracking messages of a topic (a stream or a batch of one), each record once."""
    return all_messages(envelope_stream, extra).dropDuplicates(RECORD_ID)


def row_ids(rows: DataFrame, ids: Sequence[str] | None) -> list[str]:
    """``ids``, or without them the columns that tell the records of a topic apart, if ``rows`` has these."""
    return list(ids) if ids is not None else list(RECORD_ID) if set(RECORD_ID) <= set(rows.columns) else []


def start_counts(
    envelope_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    name: str | None = "tracking_counts",
    trigger: dict | None = None,
    on_update: Callable[[DataFrame, int], None] | None = None,
    publish_to: str | None = None,
) -> StreamingQuery:
    """Keep per-vehicle, group and event counts current.

    Each batch adds its new records to the counts of the batches before and merges
    the absolute count of every key it changed into the current-counts table at
    ``table_dir`` (one version per batch; ``seen`` beside them has the ranges of
    offsets counted so far). With
    ``publish_to`` every batch's updates are also published there as count
    records (UTF-8 ``dimension:key`` key, 8-byte big-endian count), one folder
    per batch id, so a replayed batch rewrites its own records.
    ``on_update(updates, batch_id)`` sees every batch of updates as well.
    """
    spark = envelope_stream.sparkSession
    versions = VersionLog()

    def merge(records: DataFrame, batch_id: int) -> None:
        added = dimension_keys(unique_messages(records)).groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("count"))
        updates = _raised(added, read_current(spark, table_dir, COUNTS_SCHEMA, before=batch_id)).persist()
        if updates.isEmpty():
            updates.unpersist()
            return
        try:
            upsert(spark, updates, table_dir, ["dimension", "key"], batch_id, COUNTS_SCHEMA, versions=versions)
            if publish_to is not None:
                keyed = updates.select(F.concat_ws(":", "dimension", "key").alias("key"), "count")
                write_counts(keyed, publish_to, batch_id=batch_id)
            if on_update is not None:
                on_update(updates, batch_id)
        finally:
            updates.unpersist()

    return _start(envelope_stream.writeStream.foreachBatch(each_record_once(spark, f"{table_dir}/seen", merge)), checkpoint, name, trigger)


def _raised(added: DataFrame, before: DataFrame) -> DataFrame:
    """The new count of every key in ``added``: what it adds to the count ``before``."""
    known = before.select("dimension", "key", F.col("count").alias("_before"))
    return added.join(known, ["dimension", "key"], "left").withColumn("count", F.col("count") + F.coalesce("_before", F.lit(0))).drop("_before")


def current_counts(spark: SparkSession, table_dir: str, schema: str = COUNTS_SCHEMA) -> DataFrame:
    """The newest version of a counts table kept by a streaming job."""
    return read_current(spark, table_dir, schema)


CHANGELOG_TOTALS_SCHEMA = "dimension string, key string, count bigint"


def start_changelog(
    envelope_stream: DataFrame,
    out_dir: str,
    state_dir: str,
    checkpoint: str,
    *,
    feeds_dir: str | None = None,
    name: str | None = "tracking_changelog",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit one count update per valid message and dimension, in broker-time
    order within each batch and batch after batch.

    Each batch is handled in ``foreachBatch`` as a static DataFrame: running
    counts inside the batch come from the skew-safe two-level window, and the
    totals of earlier batches (a versioned table in ``state_dir``) are added.
    The batch's updates go to ``out_dir/batch=<id>``, overwritten on replay.

    With ``feeds_dir`` every update is also published twice from there, see
    :func:`publish_updates`. Totals advance last, so a batch that failed between
    its writes starts again from the same totals and replaces all of them.
    """
    spark = envelope_stream.sparkSession
    versions, decoded, counted = VersionLog(), VersionLog(keep=1), VersionLog(keep=1)

    def step(records: DataFrame, batch_id: int) -> None:
        messages = unique_messages(records).select("partition", "offset", "broker_time", *[f for _, f in DIMENSIONS])
        # The running count reads its rows twice; stored, they are decoded once.
        stored = rewritten(messages, f"{state_dir}/messages", batch_id, decoded)
        long = dimension_keys(stored, keep=("partition", "offset", "broker_time"))
        added = long.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("count"))
        increments = rewritten(added, f"{state_dir}/added", batch_id, counted)
        ranked = running_count(long, ["dimension", "key"], ["broker_time", "partition", "offset"], count_name="_in_batch", sizes=increments)
        before = read_current(spark, state_dir, CHANGELOG_TOTALS_SCHEMA, before=batch_id).withColumnRenamed("count", "_before")
        out = ranked.join(before, ["dimension", "key"], "left").select(
            "dimension", "key", "partition", "offset", (F.coalesce("_before", F.lit(0)) + F.col("_in_batch")).alias("count")
        )
        out.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        if feeds_dir is not None:
            publish_updates(spark.read.parquet(f"{out_dir}/batch={batch_id}"), feeds_dir, batch_id)
        add_to_totals(spark, increments, state_dir, ["dimension", "key"], "count", batch_id, CHANGELOG_TOTALS_SCHEMA, versions=versions)

    return _start(envelope_stream.writeStream.foreachBatch(each_record_once(spark, f"{state_dir}/seen", step)), checkpoint, name, trigger)


def publish_updates(updates: DataFrame, feeds_dir: str, batch_id: int) -> None:
    """Publish a batch of count updates (dimension, key, count) to both feeds: the count as
    eight big-endian bytes under ``counts``, and a JSON message under ``messages``. Records carry
    their destination, the feed of their dimension, and replace those of an earlier try."""
    fed = count_feed(updates)
    for feed, value in (("counts", count_to_bytes(F.col("count"))), ("messages", F.encode("payload", "UTF-8"))):
        write_feed(fed.select("destination", F.encode("key", "UTF-8").alias("key"), value.alias("value")), f"{feeds_dir}/{feed}/batch={batch_id}")


def write_feed(records: DataFrame, path: str) -> None:
    """Write one batch of a feed, in place of any earlier try."""
    records.write.mode("overwrite").parquet(path)


def read_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All published updates, each with its binary count and its JSON message:
    ``(destination, key, count, value_bytes, payload)``."""
    schema = "destination string, key binary, value binary"
    text = F.col("key").cast("string").alias("key")
    counts, messages = (spark.read.schema(schema).parquet(f"{feeds_dir}/{feed}") for feed in ("counts", "messages"))
    payload = F.col("value").cast("string")
    messages = messages.select("destination", text, F.get_json_object(payload, "$.count").cast("bigint").alias("count"), payload.alias("payload"))
    counts = counts.select("destination", text, bytes_to_count(F.col("value")).alias("count"), F.col("value").alias("value_bytes"))
    return counts.join(messages, ["destination", "key", "count"], "full")


def start_rollup(
    stream: DataFrame,
    ts: str,
    dims: Sequence[str],
    out_dir: str,
    checkpoint: str,
    *,
    lateness: str = "10 minutes",
    granularity: str = "minute",
    ids: Sequence[str] | None = None,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """A windowed rollup in append mode: each bucket is written once, after
    the watermark passes its end, and rows for closed buckets are dropped.

    Lateness is judged batch by batch: a batch's watermark is the largest ``ts`` of all
    earlier ones less ``lateness``. :func:`finish_rollup` writes the buckets that are open
    when the input ends.

    Rows equal in ``ids`` count once, by default those of one record of a topic. The state
    holds open buckets and the ids of their rows only, however long the query runs."""
    spark = stream.sparkSession
    rolled = stream_time_rollup(stream, ts, dims, granularity=granularity, lateness=lateness, ids=row_ids(stream, ids))
    # With several stateful steps, Spark judges lateness by the watermark of the batch before. Every
    # batch opens and commits one store per shuffle partition and step; for open buckets one per core
    # is enough. The query copies its settings when it starts, so these are set for it alone.
    settings, shuffle = spark.conf, "spark.sql.shuffle.partitions"
    stores = min(int(settings.get(shuffle)), spark.sparkContext.defaultParallelism)
    own = {"spark.sql.streaming.statefulOperator.allowMultiple": "false", shuffle: str(stores)}
    before = {key: settings.get(key) for key in own}
    for key, value in own.items():
        settings.set(key, value)
    try:
        return _start(rolled.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint, name, trigger)
    finally:
        for key, value in before.items():
            settings.set(key, value)


def finish_rollup(spark: SparkSession, out_dir: str, last_dir: str, checkpoint: str, dims: Sequence[str]) -> DataFrame:
    """Write the buckets that :func:`start_rollup` still holds open to ``last_dir`` and return all
    buckets. They are read from the state in its checkpoint. Call it when the input has ended
    and the query has stopped; a second call changes nothing."""
    held = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    buckets = held.select(F.col("key.window.start").alias("bucket_start"), *(F.col(f"key.{d}").alias(d) for d in dims), F.col("value.count").alias("events"))
    buckets.write.mode("overwrite").parquet(last_dir)
    closed = spark.read.schema(buckets.schema).parquet(out_dir)
    return closed.unionByName(spark.read.schema(buckets.schema).parquet(last_dir))


def start_stage(
    envelope_stream: DataFrame,
    stage_dir: str,
    checkpoint: str,
    *,
    name: str | None = "tracking_stage",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append decoded messages to a Parquet stage. The file sink commits each
    batch once through its metadata log, so a batch written again after a
    failure is not duplicated in the stage."""
    messages = unique_messages(envelope_stream).select("partition", "offset", *TRACKING_FIELDS)
    return _start(messages.writeStream.format("parquet").option("path", stage_dir), checkpoint, name, trigger)


STAGE_SCHEMA = "partition int, offset bigint, " + ", ".join(f"{f} string" for f in TRACKING_FIELDS)


def start_word_counts(
    text_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    name: str | None = "word_counts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep word counts of a text topic current (``partition, offset,
    timestamp, value`` rows; replays dropped as for tracking records)."""
    spark = text_stream.sparkSession
    unique = text_stream.dropDuplicates(["partition", "offset"])
    counts = tokenize(unique, "value").groupBy("word").count()

    versions = VersionLog()

    def merge(updates: DataFrame, batch_id: int) -> None:
        upsert(spark, updates.select("word", F.col("count").cast("bigint").alias("count")), table_dir, ["word"], batch_id, "word string, count bigint", versions=versions)

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, name, trigger)


def start_login_counts(
    audit_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    name: str | None = "login_counts",
    trigger: dict | None = None,
    print_updates: bool = True,
) -> StreamingQuery:
    """Running count of login events per actor over an audit stream; every
    update is printed as ``actor: count`` and merged into ``table_dir``."""
    spark = audit_stream.sparkSession
    unique = audit_stream.dropDuplicates(["event_uuid"])
    logins = unique.filter((F.col("action") == "LOGIN") & F.col("actor").isNotNull()).groupBy("actor").count()

    versions = VersionLog()

    def merge(updates: DataFrame, batch_id: int) -> None:
        updates = updates.select("actor", F.col("count").cast("bigint").alias("logins")).persist()
        try:
            if print_updates:
                print_lines(updates.select(F.concat(F.col("actor"), F.lit(": "), F.col("logins").cast("string")).alias("line")))
            upsert(spark, updates, table_dir, ["actor"], batch_id, "actor string, logins bigint", versions=versions)
        finally:
            updates.unpersist()

    return _start(logins.writeStream.outputMode("update").foreachBatch(merge), checkpoint, name, trigger)


def start_board(
    envelope_stream: DataFrame,
    keys: DataFrame,
    board_dir: str,
    checkpoint: str,
    *,
    name: str | None = "count_board",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a dashboard board current: every board cell (dimension, key,
    position) is overwritten by each newer absolute count of its key; keys
    outside the board are ignored and unseen cells stay null."""
    spark = envelope_stream.sparkSession
    cells = keys.select("dimension", "key", "position").dropDuplicates(["dimension", "key"])
    schema = "dimension string, key string, position int, count bigint"

    versions = VersionLog()

    def update_board(records: DataFrame, batch_id: int) -> None:
        on_board = dimension_keys(unique_messages(records)).join(cells, ["dimension", "key"])
        added = on_board.groupBy("dimension", "key", "position").agg(F.count(F.lit(1)).alias("count"))
        updates = _raised(added, read_current(spark, board_dir, schema, before=batch_id)).persist()
        try:
            upsert(spark, updates, board_dir, ["dimension", "key"], batch_id, schema, versions=versions)
        finally:
            updates.unpersist()

    return _start(envelope_stream.writeStream.foreachBatch(each_record_once(spark, f"{board_dir}/seen", update_board)), checkpoint, name, trigger)


def read_board(spark: SparkSession, keys: DataFrame, board_dir: str) -> DataFrame:
    """The board: every cell once, with its latest count or null."""
    cells = keys.select("dimension", "key", "position").dropDuplicates(["dimension", "key"])
    current = read_current(spark, board_dir, "dimension string, key string, position int, count bigint")
    return cells.join(current.select("dimension", "key", "count"), ["dimension", "key"], "left")


def start_ingestion_stamp(
    envelope_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    name: str | None = "ingestion_time",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stamp every valid message with the processing clock of its micro-batch
    (``current_timestamp()`` is fixed per batch) and append it to ``out_dir``."""
    stamped = with_ingestion_time(unique_messages(envelope_stream).select("partition", "offset", "vehicle_id", "event"))
    return _start(stamped.writeStream.format("parquet").option("path", out_dir), checkpoint, name, trigger)


def start_stage_counts(
    stage_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    name: str | None = "stage_counts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count vehicles from a stream over the stage written by :func:`start_stage`."""
    spark = stage_stream.sparkSession
    counts = stage_stream.filter(F.col("vehicle_id").isNotNull()).groupBy(F.col("vehicle_id").alias("key")).count()

    versions = VersionLog()

    def merge(updates: DataFrame, batch_id: int) -> None:
        upsert(spark, updates.select("key", F.col("count").cast("bigint").alias("count")), table_dir, ["key"], batch_id, "key string, count bigint", versions=versions)

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint, name, trigger)


def run_generated(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    batches: int,
    *,
    name: str | None = "generated",
) -> None:
    """Run a generated stream for ``batches`` micro-batches, writing each batch
    to ``out_dir/batch=<id>`` (overwritten on replay), then stop it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id < batches:
            batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    query = _start(stream.writeStream.foreachBatch(write), checkpoint, name, {"processingTime": "0 seconds"})
    try:
        while True:
            progress = query.lastProgress
            if progress is not None and progress["batchId"] >= batches - 1:
                break
            if query.exception() is not None:
                raise query.exception()
            query.awaitTermination(0.2)
    finally:
        query.stop()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish, and
    raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
