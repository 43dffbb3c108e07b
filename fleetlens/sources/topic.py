"""Reading a topic into the standard record envelope.

A topic is read either through Spark's Kafka source or from files that hold
the same envelope columns (for example a topic archived to Parquet). Both give
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp, timestampType int``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

# (topic, partition, offset) names one record; a replayed record repeats it.
RECORD_ID = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    streaming: bool = False,
    start: str | Mapping[int, int] = "earliest",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as a table or a stream of envelope rows.

    ``fmt="kafka"`` subscribes to topic ``source`` (``options`` carries the
    bootstrap servers and so on); any other format reads files with envelope
    columns at path ``source``. ``start`` is ``"earliest"`` (the default),
    ``"latest"`` for Kafka, or a mapping from partition to first offset.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        if isinstance(start, Mapping):
            import json

            opts["startingOffsets"] = json.dumps({source: {str(p): int(o) for p, o in start.items()}})
        else:
            opts["startingOffsets"] = start
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**opts).load()
        return df.select(*ENVELOPE_COLUMNS)

    if streaming:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(source)
    else:
        df = spark.read.format(fmt).options(**opts).load(source)
    df = df.select(*ENVELOPE_COLUMNS)
    if isinstance(start, Mapping):
        cond = F.lit(False)
        for part, first in start.items():
            cond = cond | ((F.col("partition") == F.lit(int(part))) & (F.col("offset") >= F.lit(int(first))))
        df = df.filter(cond)
    elif start not in ("earliest",):
        raise ValueError(f"file topics start at 'earliest' or at given offsets, not {start!r}")
    return df


def distinct_records(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per record; replays of a record collapse into one.

    A replayed record repeats its id and its bytes, so after projecting to
    the columns a job needs, replays are equal rows and ``distinct()`` removes
    them. That is a hash aggregate over the narrow projected rows with a
    map-side partial step, and the payload itself is never shuffled. Pass
    ``keys`` only for inputs whose repeated ids may differ in other columns;
    the first row per id is then kept.
    """
    if keys:
        return df.dropDuplicates(keys)
    return df.distinct()
