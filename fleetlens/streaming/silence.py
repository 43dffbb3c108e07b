"""Alerts for vehicles that have not been heard for long, raised and closed by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.time import interval_seconds
from fleetlens.operators.ingest import decode_tracking
from fleetlens.streaming.jobs import _start
from fleetlens.streaming.offsets import merge_ranges
from fleetlens.streaming.state import VersionLog, read_current

HEARD_SCHEMA = "vehicle_id string, first bigint, last bigint"
ALERTS_SCHEMA = "vehicle_id string, silent_since timestamp, heard_again timestamp"


def start_silence_alerts(
    envelope_stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    *,
    silence: str = "24 hours",
    name: str | None = "silence_alerts",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a list of silences: a vehicle was heard by no valid message for longer than ``silence``.

    A silence is raised once the topic's newest record is that far past the vehicle's last
    one, and gets its end when the vehicle is heard again. The state is, for every vehicle, the
    stretches of broker time without a silence. A late record can shorten, split or fill a
    silence, so the list depends neither on the order of records nor on how batches are cut.
    :func:`current_alerts` reads it.
    """
    spark = envelope_stream.sparkSession
    width = interval_seconds(silence) * 1_000_000
    heard_versions, alert_versions = VersionLog(), VersionLog()

    def step(batch: DataFrame, batch_id: int) -> None:
        before = read_current(spark, f"{table_dir}/heard", HEARD_SCHEMA, before=batch_id)
        stretches = merge_ranges(before.unionByName(heard_stretches(batch, width)), ["vehicle_id"], width)
        stretches.write.mode("overwrite").parquet(f"{table_dir}/heard/v={batch_id}")
        heard = spark.read.schema(HEARD_SCHEMA).parquet(f"{table_dir}/heard/v={batch_id}")
        silences(heard, width).write.mode("overwrite").parquet(f"{table_dir}/alerts/v={batch_id}")
        heard_versions.committed(spark, f"{table_dir}/heard", batch_id)
        alert_versions.committed(spark, f"{table_dir}/alerts", batch_id)

    return _start(envelope_stream.writeStream.foreachBatch(step), checkpoint, name, trigger)


def heard_stretches(records: DataFrame, width: int) -> DataFrame:
    """First and last microsecond in which each vehicle was heard, per block of ``width``: no two
    times in a block are further apart. Records that name no vehicle are under null; they only
    move the topic's clock."""
    decoded = decode_tracking(records.withColumnRenamed("timestamp", "broker_time")).filter("broker_time IS NOT NULL")
    micros = F.unix_micros("broker_time")
    vehicle = F.when(F.col("reason").isNull(), F.col("vehicle_id")).alias("vehicle_id")
    heard = decoded.groupBy(vehicle, F.floor(micros / F.lit(width)).alias("_block"))
    return heard.agg(F.min(micros).alias("first"), F.max(micros).alias("last")).drop("_block")


def silences(heard: DataFrame, width: int) -> DataFrame:
    """The gaps between a vehicle's stretches, and the one after its last if it is long enough by now."""
    now = F.lit(heard.agg(F.max("last")).first()[0]).cast("bigint")
    again = F.lead("first").over(Window.partitionBy("vehicle_id").orderBy("first"))
    gaps = heard.filter("vehicle_id IS NOT NULL").withColumn("_again", again)
    gaps = gaps.filter(F.col("_again").isNotNull() | (now - F.col("last") > F.lit(width)))
    return gaps.select("vehicle_id", F.timestamp_micros("last").alias("silent_since"), F.timestamp_micros("_again").alias("heard_again"))


def current_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All silences known so far; ``heard_again`` is null while one lasts."""
    return read_current(spark, f"{table_dir}/alerts", ALERTS_SCHEMA)
