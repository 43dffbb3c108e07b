"""Time rollups: counts per time bucket and dimensions, and lateness.

A rollup counts events per UTC bucket of their own time and a list of
dimensions. Late data is handled two ways:

* :func:`split_late` compares each event's time with its arrival time and
  sets apart those more than a tolerance away (arrival-clock lateness).
* :func:`drop_late_in_order` replays the event-time watermark of a stream
  exactly, one record at a time in arrival order: the watermark a record sees
  is the largest event time of the records before it minus the allowed
  lateness, and a record whose bucket has closed is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from fleetlens.functions.time import block_number, bucket_end, bucket_start, interval_seconds, parse_event_time


def time_rollup(
    df: DataFrame,
    ts: str | Column,
    dims: Sequence[str | Column],
    *,
    granularity: str = "minute",
    count_name: str = "events",
    ts_format: str | None = None,
) -> DataFrame:
    """Count rows per ``bucket_start`` of ``ts`` and ``dims``; rows without a time are left out.

    Null dimension values form their own group. ``ts_format`` reads a time
    that is not yet a timestamp: ``"auto"`` takes ISO-8601 text or epoch
    millisecond digits, ``"millis"`` epoch milliseconds.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    if ts_format == "auto":
        ts_col = parse_event_time(ts_col.cast("string"))
    elif ts_format == "millis":
        ts_col = F.timestamp_millis(ts_col.cast("bigint"))
    elif ts_format is not None:
        raise ValueError("ts_format is None, 'auto' or 'millis'")
    dim_cols = [F.col(d) if isinstance(d, str) else d for d in dims]
    timed = df.select(bucket_start(ts_col, granularity).alias("bucket_start"), *dim_cols)
    return (
        timed.filter(F.col("bucket_start").isNotNull())
        .groupBy("bucket_start", *[F.col(f"`{c}`") for c in timed.columns if c != "bucket_start"])
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def with_segment(df: DataFrame, bucket_col: str = "bucket_start", segment: str = "hour") -> DataFrame:
    """Add ``segment``, the start of the coarser time segment holding each bucket."""
    return df.withColumn("segment", bucket_start(F.col(bucket_col), segment))


def split_late(
    df: DataFrame, ts: str | Column, arrival: str | Column, tolerance: str = "10 minutes"
) -> tuple[DataFrame, DataFrame]:
    """``(on_time, late)``: on time when event time lies within ``tolerance`` of
    arrival, ends included; all else, null times too, is late."""
    flagged = with_late_flag(df, ts, arrival, tolerance)
    return flagged.filter(~F.col("is_late")), flagged.filter(F.col("is_late"))


def with_late_flag(df: DataFrame, ts: str | Column, arrival: str | Column, tolerance: str = "10 minutes") -> DataFrame:
    """Add ``is_late`` as in :func:`split_late`."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    arrival_col = F.col(arrival) if isinstance(arrival, str) else arrival
    micros = interval_seconds(tolerance) * 1_000_000
    diff = F.abs(F.unix_micros(ts_col) - F.unix_micros(arrival_col))
    return df.withColumn("is_late", F.coalesce(diff > F.lit(micros), F.lit(True)))


def drop_late_in_order(
    df: DataFrame,
    ts: str,
    order: Sequence[str],
    *,
    lateness: str = "10 minutes",
    granularity: str = "minute",
    block: str | int = "1 minute",
    newest: int | None = None,
) -> DataFrame:
    """Keep the rows a stream read in ``order`` would keep under an event-time
    watermark of ``lateness``, judged one record at a time.

    ``order[0]`` is the arrival time. The watermark seen by a row is the
    largest ``ts`` among the rows before it, minus ``lateness``; the row is
    dropped when its bucket ends at or before that watermark. The running
    maximum is computed in two levels (per arrival-time block, then across
    blocks) so no window spans the whole table. A block holds every row that
    arrives within ``block``. ``newest`` is the largest ``ts`` of rows that came
    before all of ``df``, in microseconds since 1970.
    """
    order = list(order)
    rows = df.filter(F.col(ts).isNotNull()).withColumn("_block", block_number(F.col(order[0]), block))
    inside = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_max_in_block", F.max(F.col(ts)).over(inside))

    block_max = rows.groupBy("_block").agg(F.max(F.col(ts)).alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per arrival block: the table grows with the time span, not the data.
    prior = block_max.select("_block", F.max("_block_max").over(earlier).alias("_max_before_block"))

    joined = rows.join(prior, "_block", "left")
    seen = F.greatest(F.col("_max_in_block"), F.col("_max_before_block"), F.timestamp_micros(F.lit(newest).cast("bigint")))
    watermark = F.timestamp_micros(F.unix_micros(seen) - F.lit(interval_seconds(lateness) * 1_000_000))
    keep = watermark.isNull() | (bucket_end(F.col(ts), granularity) > watermark)
    return joined.filter(keep).drop("_block", "_max_in_block", "_max_before_block")


def stream_time_rollup(
    stream: DataFrame,
    ts: str,
    dims: Sequence[str],
    *,
    granularity: str = "minute",
    lateness: str = "10 minutes",
    count_name: str = "events",
    ids: Sequence[str] = (),
) -> DataFrame:
    """A rollup over a stream whose buckets close ``lateness`` after the
    largest event time seen; run it in append mode so that each bucket is
    emitted once, after it closes, and rows for closed buckets are dropped.

    Rows equal in ``ids`` are copies and count once. Their ids are kept until the
    bucket closes; a copy that comes later is dropped with all rows of that bucket."""
    width = f"{interval_seconds(granularity)} seconds"
    rows = stream.filter(F.col(ts).isNotNull()).withWatermark(ts, lateness)
    rows = rows.select(F.window(F.col(ts), width).alias("window"), *dict.fromkeys([*dims, *ids]))
    if ids:
        rows = rows.dropDuplicates([*ids, "window"])
    return rows.groupBy("window", *dims).agg(F.count(F.lit(1)).alias(count_name)).select(F.col("window.start").alias("bucket_start"), *dims, count_name)


def time_rollup_auto(
    df: DataFrame,
    ts: str,
    *,
    geo: tuple[str, str] | None = ("location.lat", "location.lon"),
    exclude: Sequence[str] = (),
    granularity: str = "minute",
    ts_format: str | None = None,
    count_name: str = "events",
) -> DataFrame:
    """A rollup whose dimensions are all fields of the rows except the time and the ``exclude``d columns.

    Dimensions keep their types; those inside structs are named by their path. The two ``geo``
    fields become one dimension ``geo``, an array of both, or null unless both are there. An
    empty array counts as null. Null is a value of its own.
    """

    def fields(schema: StructType, prefix: str = "") -> list[tuple[str, Column, DataType]]:
        found = []
        for f in schema.fields:
            path = prefix + f.name
            column = F.col(".".join(f"`{part}`" for part in path.split("\0")))
            found += fields(f.dataType, f"{path}\0") if isinstance(f.dataType, StructType) else [(path.replace("\0", "."), column, f.dataType)]
        return found

    leaves = fields(StructType([f for f in df.schema.fields if f.name != ts and f.name not in exclude]))
    merged = {path: column for path, column, _ in leaves if geo and path in geo}
    dims = [(F.when(F.size(column) > 0, column) if isinstance(kind, ArrayType) else column).alias(path) for path, column, kind in leaves if path not in merged]
    if len(merged) == 2:
        lat, lon = (merged[path] for path in geo)
        dims.append(F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat, lon)).alias("geo"))
    return time_rollup(df, ts, dims, granularity=granularity, ts_format=ts_format, count_name=count_name)
