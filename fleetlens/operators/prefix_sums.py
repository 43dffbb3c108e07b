"""Running sums that no single task has to carry alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
    *,
    block_size: int = 100_000,
) -> DataFrame:
    """Replace each column of ``values`` by its sum over the earlier rows of the
    same ``partition_by`` group in ``order_by`` order, all in one pass.

    ``order_by[0]`` must be a non-negative whole number. Rows are cut into
    blocks of ``block_size`` values of it; a window runs within each block,
    the block totals (one row per block) get their own running sum, and the
    two are added. No window over rows ever holds more than one block.
    """
    if not values:
        return df
    parts = list(partition_by)
    blocked = df.withColumn("_blk", F.floor(F.col(order_by[0]) / F.lit(block_size)).cast("bigint"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = earlier.partitionBy(*parts, "_blk").orderBy(*order_by)
    across = earlier.partitionBy(*parts).orderBy("_blk")

    def before(value: str, window) -> Column:
        return F.coalesce(F.sum(f"`{value}`").over(window), F.lit(0))

    totals = blocked.groupBy(*parts, "_blk").agg(*[F.sum(f"`{v}`").alias(v) for v in values])
    offsets = totals.select(*parts, "_blk", F.struct(*[before(v, across).alias(v) for v in values]).alias("_pre"))
    joined = blocked.withColumns({v: before(v, inside) for v in values}).join(offsets, [*parts, "_blk"])
    return joined.withColumns({v: F.col(f"`{v}`") + F.col("_pre").getField(v) for v in values}).drop("_blk", "_pre")
