"""Jobs over tracker log files (one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import parse_event_time, utc_text
from fleetlens.operators.counts import tracking_counts
from fleetlens.operators.ingest import TRACKING_FIELDS, ingest_lines
from fleetlens.plans.tracking import messages
from fleetlens.session import new_work_dir, read_table

LINES_TABLE = "tracking_lines"


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with ``parsed`` and the six message fields (null when unparsed).

    Each (file_name, line_no) names one line and appears once, so no
    de-duplication is needed.
    """
    lines = read_table(spark, tables_dir, LINES_TABLE)
    return ingest_lines(lines).select("file_name", "line_no", "parsed", *TRACKING_FIELDS)


def log_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse log lines once and store them, with the lines that do not parse set apart.

    Returns every line with its parse result from ``out_dir/lines`` (a fresh folder under the
    shared folder by default); the rejects (file, line number and raw text) are in ``out_dir/rejects``.
    """
    root = out_dir or new_work_dir(spark, "log-ingest")
    lines = ingest_lines(read_table(spark, tables_dir, LINES_TABLE))
    raw = F.when(~F.col("parsed"), F.col("line")).alias("line")
    lines.select("file_name", "line_no", "parsed", *TRACKING_FIELDS, raw).write.mode("overwrite").parquet(f"{root}/lines")
    stored = spark.read.parquet(f"{root}/lines")
    stored.filter(~F.col("parsed")).select("file_name", "line_no", "line").write.mode("overwrite").parquet(f"{root}/rejects")
    return stored.drop("line")


def log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per vehicle, group and event of the lines that parse."""
    return tracking_counts(parsed_lines(spark, tables_dir).filter(F.col("parsed")))


def reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per vehicle and UTC day in the log files and in the topic, to find what either lacks.
    Messages without a vehicle or a readable time are left out on both sides."""
    in_logs = parsed_lines(spark, tables_dir).filter("parsed").select("vehicle_id", "timestamp", F.lit(1).alias("logged"))
    in_topic = messages(spark, tables_dir, fields=("timestamp", "vehicle_id")).select("vehicle_id", "timestamp", F.lit(0).alias("logged"))
    day = utc_text(parse_event_time(F.col("timestamp"))).substr(1, 10).cast("date")
    dated = in_logs.unionByName(in_topic).select("vehicle_id", day.alias("day"), "logged").filter("vehicle_id IS NOT NULL AND day IS NOT NULL")
    return dated.groupBy("vehicle_id", "day").agg(F.sum("logged").alias("log_messages"), F.sum(1 - F.col("logged")).alias("topic_messages"))
