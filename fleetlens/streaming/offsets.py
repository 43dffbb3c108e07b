"""The records a stream has seen, kept as ranges of offsets.

A topic numbers the records of a partition without gaps, or nearly so. One range
per partition and gap therefore says which records have been counted, however many
there are, and a replay of any part of the topic adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.sources.topic import RECORD_ID
from fleetlens.streaming.state import VersionLog, read_current, rewritten

RANGES_SCHEMA = "topic string, partition int, first bigint, last bigint"

#: Offsets that one task compares at most; a partition of the topic can hold any number.
BLOCK = 1 << 16

_PARTITION = ["topic", "partition"]


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / F.lit(BLOCK)).cast("bigint")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges, each within one block."""
    offsets = records.select(*RECORD_ID).distinct().withColumn("_block", _block("offset"))
    # Offsets in a row without a gap keep the same distance from their rank.
    rank = F.row_number().over(Window.partitionBy(*_PARTITION, "_block").orderBy("offset"))
    runs = offsets.withColumn("_run", F.col("offset") - rank).groupBy(*_PARTITION, "_block", "_run")
    return runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("_block", "_run")


def merge_ranges(ranges: DataFrame, keys: Sequence[str] = _PARTITION, reach: int = 1) -> DataFrame:
    """Ranges (``first``, ``last``) of the same ``keys``, made one where the next begins at most
    ``reach`` after the end of all before: with 1, where they overlap or touch."""
    along = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first") - reached > reach), F.col("first"))
    start = F.max("_begins").over(along.rowsBetween(Window.unboundedPreceding, 0))
    joined = ranges.withColumn("_begins", begins).withColumn("_start", start).groupBy(*keys, "_start").agg(F.max("last").alias("last"))
    return joined.select(*keys, F.col("_start").alias("first"), "last")


def _same_partition(a: str, b: str) -> Column:
    return F.col(f"{a}.topic").eqNullSafe(F.col(f"{b}.topic")) & F.col(f"{a}.partition").eqNullSafe(F.col(f"{b}.partition"))


def near_ranges(seen: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ranges of ``seen``, cut to the offsets that ``ranges`` span in each partition."""
    span = ranges.groupBy(*_PARTITION).agg(F.min("first").alias("low"), F.max("last").alias("high"))
    near = seen.alias("s").join(span.alias("b"), _same_partition("s", "b") & (F.col("first") <= F.col("high")) & (F.col("last") >= F.col("low")))
    return near.select("s.topic", "s.partition", F.greatest("first", "low").alias("first"), F.least("last", "high").alias("last"))


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows of ``records`` whose offsets lie in no range of ``seen``.

    Ranges are cut into blocks, so that a partition with most of the rows is compared by many tasks.
    """
    blocks = seen.withColumn("_block", F.explode(F.sequence(_block("first"), _block("last"))))
    inside = (F.col("r._block") == F.col("k._block")) & F.col("r.offset").between(F.col("k.first"), F.col("k.last"))
    return records.withColumn("_block", _block("offset")).alias("r").join(blocks.alias("k"), _same_partition("r", "k") & inside, "left_anti").drop("_block")


def each_record_once(spark: SparkSession, seen_dir: str, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that passes on only records that no earlier batch had.

    ``handle`` gets the envelope rows of new records, in which a record can still stand twice,
    and the batch id. The ranges are stored after it returns, so a batch that failed gets the
    same rows again.

    The ranges of a batch, and those seen before that lie near them, are stored first. So the ids
    are read once for both, and Spark knows how few ranges there are: it sends these to the
    records, and whole payloads are not shuffled to find the replayed ones.
    """
    versions, own, known = VersionLog(), VersionLog(), VersionLog()

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = read_current(spark, seen_dir, RANGES_SCHEMA, before=batch_id)
        ranges = rewritten(offset_ranges(batch), f"{seen_dir}/batch", batch_id, own)
        near = rewritten(near_ranges(seen, ranges), f"{seen_dir}/near", batch_id, known)
        handle(unseen(batch, near), batch_id)
        merge_ranges(seen.unionByName(ranges)).write.mode("overwrite").parquet(f"{seen_dir}/v={batch_id}")
        versions.committed(spark, seen_dir, batch_id)

    return step
