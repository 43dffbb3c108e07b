"""A live rollup that judges lateness record by record and emits each bucket once.

Spark's own watermark moves once per micro-batch, so which late rows it drops
depends on how the stream is cut. Here the newest event time and the open
buckets are carried from batch to batch, and rows are judged in arrival order,
so the same input gives the same buckets however it is cut.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import bucket_end, interval_seconds, millis_time, parse_event_time
from fleetlens.operators.rollup import drop_late_in_order, time_rollup
from fleetlens.sources.topic import RECORD_ID
from fleetlens.streaming.jobs import _start, all_messages, row_ids
from fleetlens.streaming.state import VersionLog, latest_version, read_current, rewritten


def start_ordered_rollup(
    stream: DataFrame,
    ts: str,
    dims: Sequence[str],
    order: Sequence[str],
    out_dir: str,
    state_dir: str,
    checkpoint: str,
    *,
    lateness: str = "10 minutes",
    granularity: str = "minute",
    ids: Sequence[str] | None = None,
    name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count rows per bucket of ``ts`` and ``dims``; a bucket goes to ``out_dir`` once, when it closes.

    It closes when the newest ``ts`` is ``lateness`` past its end; later rows for it are dropped.
    Batches must arrive in ``order``, whose first column is the arrival time; rows within one may
    not. Open buckets stay in ``state_dir``; :func:`close_buckets` emits them when the input has ended.

    Rows equal in ``ids`` are copies and count once, by default those of one record of a topic. The
    ids of rows in open buckets stay in ``state_dir``, too; copies for closed ones are late anyway.
    """
    spark = stream.sparkSession
    opened, newest_seen, counted, timed = VersionLog(), VersionLog(), VersionLog(), VersionLog(keep=1)
    schema = bucket_schema(stream, dims)
    ids = row_ids(stream, ids)
    ids_schema = ", ".join(f"`{c}` {stream.schema[c].dataType.simpleString()}" for c in dict.fromkeys([*ids, ts]))

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(ts).isNotNull()).select(*dict.fromkeys([ts, *dims, *order, *ids]))
        if ids:
            held = read_current(spark, f"{state_dir}/ids", ids_schema, before=batch_id)
            same = reduce(and_, (F.col(f"r.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ids))
            rows = rows.dropDuplicates(ids).alias("r").join(held.alias("h"), same, "left_anti")
        # Lateness needs the rows several times; stored, they are decoded once.
        rows = rewritten(rows, f"{state_dir}/rows", batch_id, timed)
        known = read_current(spark, f"{state_dir}/newest", "newest bigint", before=batch_id).first()
        known = known and known["newest"]
        newest = rows.select(F.greatest(F.max(F.unix_micros(ts)), F.lit(known).cast("bigint"))).first()[0]
        kept = drop_late_in_order(rows, ts, order, lateness=lateness, granularity=granularity, newest=known)
        before = read_current(spark, f"{state_dir}/open", schema, before=batch_id)
        both = before.unionByName(time_rollup(kept, ts, dims, granularity=granularity))
        counts = both.groupBy("bucket_start", *dims).agg(F.sum("events").alias("events")).persist()
        try:
            watermark = F.timestamp_micros(F.lit(newest).cast("bigint") - F.lit(interval_seconds(lateness) * 1_000_000))
            closed = lambda time: F.coalesce(bucket_end(F.col(time), granularity) <= watermark, F.lit(False))
            if ids:
                still_open = held.unionByName(rows.select(held.columns)).filter(~closed(ts))
                rewritten(still_open, f"{state_dir}/ids", batch_id, counted)
            counts.filter(closed("bucket_start")).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
            counts.filter(~closed("bucket_start")).write.mode("overwrite").parquet(f"{state_dir}/open/v={batch_id}")
            spark.range(1).select(F.lit(newest).cast("bigint").alias("newest")).write.mode("overwrite").parquet(f"{state_dir}/newest/v={batch_id}")
            opened.committed(spark, f"{state_dir}/open", batch_id)
            newest_seen.committed(spark, f"{state_dir}/newest", batch_id)
        finally:
            counts.unpersist()

    return _start(stream.writeStream.foreachBatch(step), checkpoint, name, trigger)


def bucket_schema(rows: DataFrame, dims: Sequence[str]) -> str:
    """Schema of the buckets of ``rows`` as start_ordered_rollup writes them."""
    return ", ".join(["bucket_start timestamp", *(f"`{d}` {rows.schema[d].dataType.simpleString()}" for d in dims), "events bigint"])


def close_buckets(spark: SparkSession, out_dir: str, state_dir: str, schema: str) -> DataFrame:
    """Emit the buckets still open after the last batch, and return all buckets.

    Call it when the input has ended and the query has stopped; a second call changes nothing.
    """
    if latest_version(spark, f"{state_dir}/open") is not None:
        read_current(spark, f"{state_dir}/open", schema).write.mode("overwrite").parquet(f"{out_dir}/batch=-1")
    return spark.read.schema(schema).parquet(out_dir).drop("batch")


def timed_messages(envelope_stream: DataFrame) -> DataFrame:
    """Valid tracking messages of a topic stream with the ``event_time`` they name; rollups count each record once."""
    return all_messages(envelope_stream).select(*RECORD_ID, "broker_time", "event", parse_event_time(F.col("timestamp")).alias("event_time"))


def timed_audit_events(audit_stream: DataFrame) -> DataFrame:
    """Audit events with their ``event_time``; pass ``ids=["event_uuid"]`` to count each once."""
    return audit_stream.select("received_at", "event_uuid", "system", "action", millis_time(F.col("timestamp")).alias("event_time"))
