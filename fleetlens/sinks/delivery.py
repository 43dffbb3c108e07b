"""Delivering rows: topics, files, the console and outside endpoints.

Every writer here is safe to call again for the same batch. File targets keep
one folder per batch id and overwrite it, so a batch replayed after a failure
replaces its own output and never adds rows. Counts are published as absolute
values, so replaying an update is harmless too.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.json import json_scalar
from fleetlens.functions.time import bucket_start, utc_text
from fleetlens.operators.counts import count_to_bytes
from fleetlens.operators.transforms import flatten_entries
from fleetlens.session import ship_with_tasks

ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_value(df: DataFrame, columns: Sequence[str] | None = None, *, keep_nulls: bool = True, flatten: bool = False) -> Column:
    """The listed columns as one UTF-8 JSON object per row.

    Null fields are written as ``null`` when ``keep_nulls`` is set and left
    out otherwise; timestamps are ISO-8601 UTC text. With ``flatten`` the
    object has one level whose keys are leaf paths (``location.lat``,
    ``objects[0]``) and whose values keep their JSON types.
    """
    names = list(columns) if columns is not None else df.columns
    if flatten:
        entries = flatten_entries(df, names)
        if not keep_nulls:
            entries = F.filter(entries, lambda e: e["value"] != "null")
        members = F.transform(entries, lambda e: F.concat(json_scalar(e["path"]), F.lit(":"), e["value"]))
        return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    options = {"timestampFormat": ISO_MICROS_UTC, "timeZone": "UTC", "ignoreNullFields": str(not keep_nulls).lower()}
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in names]), options)


def to_records(
    df: DataFrame,
    *,
    key: str | None = None,
    columns: Sequence[str] | None = None,
    keep_nulls: bool = True,
    flatten: bool = False,
) -> DataFrame:
    """Rows as topic records ``(key binary, value binary)``: the value is the
    row as UTF-8 JSON, the key the UTF-8 bytes of column ``key`` (or null)."""
    value = json_value(df, columns, keep_nulls=keep_nulls, flatten=flatten)
    key_col = F.encode(F.col(key).cast("string"), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.encode(value, "UTF-8").alias("value"))


def write_topic(
    records: DataFrame,
    target: str,
    *,
    fmt: str = "parquet",
    batch_id: int = 0,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``(key, value)`` records to a topic or a folder.

    ``fmt="kafka"`` publishes to topic ``target`` through Spark's Kafka sink.
    Any other format writes the batch into ``target/batch=<batch_id>``,
    replacing what an earlier attempt of the same batch left there.
    """
    if fmt == "kafka":
        records.write.format("kafka").options(**(options or {})).option("topic", target).save()
        return
    records.write.mode("overwrite").format(fmt).options(**(options or {})).save(f"{target.rstrip('/')}/batch={batch_id}")


def write_routed(
    records: DataFrame,
    target: str,
    *,
    topic_col: str = "topic",
    fmt: str = "parquet",
    batch_id: int = 0,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``(topic, key, value)`` records, each to the topic its row names.

    With ``fmt="kafka"`` Spark's Kafka sink routes every row by its ``topic``
    column. Other formats write one folder per topic under
    ``target/batch=<batch_id>``, replacing an earlier attempt of the batch.
    Everything stays on the JVM, so routing costs no Python per row.
    """
    rows = records.withColumnRenamed(topic_col, "topic") if topic_col != "topic" else records
    if fmt == "kafka":
        rows.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
        return
    safe = F.regexp_replace(F.col("topic"), "/", "_")
    (
        rows.withColumn("route", safe)
        .write.mode("overwrite")
        .format(fmt)
        .options(**(options or {}))
        .partitionBy("route")
        .save(f"{target.rstrip('/')}/batch={batch_id}")
    )


def read_topic_folder(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read back every batch written by :func:`write_topic` into a folder."""
    return spark.read.format(fmt).load(target)


def count_records(counts: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """Counts as topic records: UTF-8 key and the count as eight big-endian bytes."""
    return counts.select(F.encode(F.col(key), "UTF-8").alias("key"), count_to_bytes(F.col(count)).alias("value"))


def write_counts(counts: DataFrame, target: str, *, fmt: str = "parquet", batch_id: int = 0) -> None:
    """Publish absolute counts as binary records (see :func:`count_records`)."""
    write_topic(count_records(counts), target, fmt=fmt, batch_id=batch_id)


def write_json(
    df: DataFrame,
    path: str,
    *,
    records_per_file: int | None = None,
    partition_by: Sequence[str] = (),
    batch_id: int = 0,
) -> None:
    """Write rows as JSON lines, in folders per ``partition_by`` value.

    Each batch lands in its own ``batch=<id>`` folder under every partition
    and is written with dynamic partition overwrite, so a replayed batch
    replaces exactly its own files. ``records_per_file`` caps file size.
    """
    writer = df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer = writer.option("timestampFormat", ISO_MICROS_UTC).option("timeZone", "UTC").option("ignoreNullFields", "false")
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", str(records_per_file))
    writer.partitionBy(*partition_by, "batch").json(path)


def format_lines(df: DataFrame, template: str, *cols: str) -> DataFrame:
    """Printable lines built with a ``format_string`` template."""
    return df.select(F.format_string(template, *[F.col(c) for c in cols]).alias("line"))


def _print_partition(rows: Iterable) -> None:
    for row in rows:
        print(row[0], flush=True)


def print_lines(lines: DataFrame, col: str = "line") -> None:
    """Print each line to the console of the task that holds it.

    Lines are printed where they are, partition by partition, so nothing is
    gathered on the Spark driver.
    """
    ship_with_tasks()
    lines.select(col).foreachPartition(_print_partition)


class FolderClient:
    """A publishing client that appends messages to JSON-lines files.

    It stands in for an endpoint client (HTTP, MQTT, NATS, IoT hub) and has
    the same three methods: ``send``, ``flush`` and ``close``. Each instance
    writes its own file under ``root/route=<topic>/``, so all tasks must see ``root`` as a local
    folder. :func:`deliver` needs no such folder.
    """

    def __init__(self, root: str):
        self.root = root
        self.name = f"part-{uuid.uuid4().hex}.jsonl"
        self.handles: dict[str, object] = {}

    def send(self, topic: str, qos: int, payload: str) -> None:
        handle = self.handles.get(topic)
        if handle is None:
            folder = os.path.join(self.root, f"route={topic.replace('/', '_')}")
            os.makedirs(folder, exist_ok=True)
            handle = open(os.path.join(folder, self.name), "w", encoding="utf-8")
            self.handles[topic] = handle
        handle.write(json.dumps({"topic": topic, "qos": qos, "payload": payload}, ensure_ascii=False) + "\n")

    def flush(self) -> None:
        for handle in self.handles.values():
            handle.flush()

    def close(self) -> None:
        for handle in self.handles.values():
            handle.close()


def routed_messages(
    df: DataFrame,
    *,
    topic: str,
    qos: int = 2,
    topic_col: str | None = None,
    qos_col: str | None = None,
    columns: Sequence[str] | None = None,
    flatten: bool = False,
    payload_col: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each row as a message ``(*keep, topic, qos, payload)`` with the row as JSON.

    A row may override the topic and the quality of service separately
    through ``topic_col`` and ``qos_col``. ``payload_col`` takes a ready-made text column
    as it is instead of the row as JSON.
    """
    payload = F.col(payload_col) if payload_col else json_value(df, columns, flatten=flatten)
    route_topic = F.coalesce(F.col(topic_col), F.lit(topic)) if topic_col else F.lit(topic)
    route_qos = F.coalesce(F.col(qos_col).cast("int"), F.lit(qos)) if qos_col else F.lit(qos)
    return df.select(*keep, route_topic.alias("topic"), route_qos.alias("qos"), payload.alias("payload"))


def deliver(messages: DataFrame, root: str) -> DataFrame:
    """Deliver messages to the endpoint's folder ``root`` and return what has arrived there.

    Spark commits each task's messages once, so a task that failed and ran again delivers none
    twice. ``root`` may be any storage that the cluster shares.
    """
    messages.write.mode("append").parquet(root)
    return messages.sparkSession.read.schema(messages.schema).parquet(root)


def publish(df: DataFrame, client_factory: Callable[[], object], **routing) -> None:
    """Send each row as a JSON message to an outside endpoint; ``routing`` is as in :func:`routed_messages`.

    Payloads are built on the JVM; each partition then opens one client from ``client_factory``,
    sends its rows, flushes and closes. A failed send fails the task, and Spark retries
    it, so receivers may see a message more than once.
    """
    messages = routed_messages(df, **routing)

    def send_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.send(row["topic"], row["qos"], row["payload"])
            client.flush()
        finally:
            client.close()

    ship_with_tasks()
    messages.foreachPartition(send_partition)


def fan_out(df: DataFrame, sinks: Mapping[str, Callable[[DataFrame], None]]) -> None:
    """Deliver the same rows to every sink from one read.

    The rows are persisted once and handed to each sink in turn; an empty
    sink list is an error raised before anything is read.
    """
    if not sinks:
        raise ValueError("fan_out needs at least one sink")
    cached = df.persist()
    try:
        for write in sinks.values():
            write(cached)
    finally:
        cached.unpersist()


SEGMENT_FORMAT = "yyyy-MM-dd'T'HH"


def write_rollup(df: DataFrame, path: str, *, bucket_col: str = "bucket_start", segment: str = "hour") -> None:
    """Store a rollup partitioned by time segment (the start of each bucket's
    hour by default), so readers can prune whole segments by time.

    Segments are written with dynamic partition overwrite: rewriting a
    segment replaces it, other segments stay.
    """
    start = bucket_start(F.col(bucket_col), segment)
    seg_text = F.replace(utc_text(start).substr(1, 13), F.lit(" "), F.lit("T"))
    (
        df.withColumn("segment", seg_text)
        .repartition("segment")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("segment")
        .parquet(path)
    )


def read_rollup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a segmented rollup back, with ``segment`` as a UTC timestamp.

    ``schema`` lists the stored columns plus ``segment string``; giving it
    keeps Spark from guessing a type for the segment folder names.
    """
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    seg = F.to_timestamp(F.concat(F.col("segment"), F.lit(":00:00Z")), "yyyy-MM-dd'T'HH:mm:ssXXX")
    return df.withColumn("segment", seg)
