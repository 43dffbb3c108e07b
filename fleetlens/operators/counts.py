"""Counting: all-time counts per key and per (dimension, key).

Counts are plain grouped aggregates. Spark aggregates partially inside each
map task before the shuffle, so a hot key (one vehicle holding a third of all
rows) reaches the reducer as one partial count per task, not as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Count dimensions of tracking messages: (dimension name, message field).
DIMENSIONS = (("vehicle", "vehicle_id"), ("group", "group_id"), ("event", "event"))

# Feed each dimension's count updates are addressed to.
FEEDS = {"vehicle": "/topic/track/byvehicle", "group": "/topic/track/bygroup", "event": "/topic/track/byevent"}


def count_by(
    df: DataFrame,
    key: str | Column,
    *,
    where: Column | None = None,
    key_name: str = "key",
    count_name: str = "count",
) -> DataFrame:
    """Count rows per non-null key, optionally after a filter."""
    key_col = F.col(key) if isinstance(key, str) else key
    if where is not None:
        df = df.filter(where)
    return (
        df.select(key_col.alias(key_name))
        .filter(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def dimension_keys(messages: DataFrame, dimensions=DIMENSIONS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per message and dimension whose field is not null: ``(dimension, key)``.

    Built with ``unpivot`` (an Expand node), so one scan feeds all dimensions.
    """
    renamed = messages.select(*keep, *[F.col(f).alias(d) for d, f in dimensions])
    long = renamed.unpivot(list(keep), [d for d, _ in dimensions], "dimension", "key")
    return long.filter(F.col("key").isNotNull())


def tracking_counts(messages: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """All-time counts per (dimension, key) from one pass over the messages."""
    return dimension_keys(messages, dimensions).groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("count"))


def count_board(counts: DataFrame, keys: DataFrame) -> DataFrame:
    """Current counts for a fixed list of board cells.

    ``keys`` has ``dimension, key, position``; every cell appears once, with a
    null count when its key has not been seen, and keys outside the list never
    appear. The board is a small configuration table, joined by key.
    """
    cells = keys.select("dimension", "key", "position").dropDuplicates(["dimension", "key"])
    return cells.join(counts.select("dimension", "key", "count"), ["dimension", "key"], "left")


def count_feed(counts: DataFrame) -> DataFrame:
    """One JSON message per count, addressed to its dimension's feed.

    The payload is ``{"vehicle": key, "count": n}`` (or ``group`` / ``event``),
    written by ``to_json`` so that quotes and control characters are escaped.
    """
    dim = F.col("dimension")
    destination = F.when(dim == "vehicle", FEEDS["vehicle"]).when(dim == "group", FEEDS["group"]).when(
        dim == "event", FEEDS["event"]
    )
    payload = F.when(dim == "vehicle", F.to_json(F.struct(F.col("key").alias("vehicle"), F.col("count"))))
    payload = payload.when(dim == "group", F.to_json(F.struct(F.col("key").alias("group"), F.col("count"))))
    payload = payload.when(dim == "event", F.to_json(F.struct(F.col("key").alias("event"), F.col("count"))))
    return counts.withColumn("destination", destination).withColumn("payload", payload)


def word_count(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per word."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def count_to_bytes(count: Column) -> Column:
    """A long as eight big-endian bytes (258 is ``00 00 00 00 00 00 01 02``)."""
    return F.unhex(F.lpad(F.hex(count), 16, "0"))


def bytes_to_count(value: Column) -> Column:
    """Inverse of :func:`count_to_bytes`."""
    return F.conv(F.hex(value), 16, 10).cast("decimal(20,0)").cast("bigint")
