"""The latest known state of every vehicle, kept current by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import parse_event_time
from fleetlens.operators.ingest import decode_tracking
from fleetlens.streaming.jobs import _start
from fleetlens.streaming.state import VersionLog, upsert

STATE_SCHEMA = "vehicle_id string, seen_at timestamp, group_id string, event string, location string, message string"


def start_fleet_state(
    envelope_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    name: str | None = "fleet_state",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the newest message of every vehicle, taken whole, in the table at ``table_dir``.

    Newest is by the time that the message names, then partition and offset, so a late older
    message never replaces a newer one. The state is one record per vehicle. A replayed record
    changes no maximum, so records need no ids in the state. Messages without a vehicle or a
    readable time are left out.
    """
    spark = envelope_stream.sparkSession
    decoded = decode_tracking(envelope_stream.withColumnRenamed("timestamp", "broker_time")).filter("reason IS NULL AND vehicle_id IS NOT NULL")
    timed = decoded.withColumn("seen_at", parse_event_time(F.col("timestamp"))).filter("seen_at IS NOT NULL")
    newest = F.max(F.struct("seen_at", "partition", "offset", "group_id", "event", "location", "message"))
    states = timed.groupBy("vehicle_id").agg(newest.alias("last")).select("vehicle_id", "last.seen_at", "last.group_id", "last.event", "last.location", "last.message")
    versions = VersionLog()

    def merge(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        try:
            if not updates.isEmpty():
                upsert(spark, updates, table_dir, ["vehicle_id"], batch_id, STATE_SCHEMA, versions=versions)
        finally:
            updates.unpersist()

    return _start(states.writeStream.outputMode("update").foreachBatch(merge), checkpoint, name, trigger)
