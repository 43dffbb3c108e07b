"""Changelogs: the running count of a key at every record, and back again.

A running count is a cumulative window over each key's records in order. A
plain ``Window.partitionBy(key)`` would send all rows of a hot key (one
vehicle may hold a third of all rows) to a single task. The count is computed
in two levels instead:

1. Records are cut into time blocks of their ordering time. Within each
   ``(key, block)`` a row number is taken; a block holds only the rows of one
   key in one short stretch of time, so no window partition grows with the
   whole table.
2. Per ``(key, block)`` totals (one row per block, not per record) are summed
   cumulatively per key, giving the count before each block.

The result is the sum of the two, exactly the running count in order.

Where the number of rows of each key is known, only large keys are cut into blocks.
Most keys have few rows in a minute, so their blocks would be nearly as many as the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import block_number

#: Rows of one key that a single task may well sort.
LARGE_KEY = 100_000


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    block: str | int = "1 minute",
    count_name: str = "count",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``count``: how many rows of the same ``keys`` come up to and including
    this one in ``order``.

    ``order[0]`` must be a timestamp; rows are cut into time blocks of width
    ``block`` on it. The remaining ``order`` columns break ties. One task sorts
    a key's rows of one block, so choose a width that keeps these few.

    ``sizes`` (``keys`` and ``count``) has the number of rows of each key, if it is known:
    then keys with up to ``LARGE_KEY`` rows are counted whole.
    """
    keys = list(keys)
    order = list(order)
    number = block_number(F.col(order[0]), block)
    if sizes is None:
        blocked = df.withColumn("_block", number)
    else:
        # Each large key has many rows, so the list of them is short.
        large = sizes.filter(F.col("count") > LARGE_KEY).select(*keys, F.lit(True).alias("_large"))
        blocked = df.join(F.broadcast(large), keys, "left").withColumn("_block", F.when(F.col("_large"), number))
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    ranked = blocked.withColumn("_rank", F.row_number().over(within))

    in_blocks = blocked if sizes is None else blocked.filter("_large")
    totals = in_blocks.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))

    if sizes is None:
        joined = ranked.join(offsets, [*keys, "_block"], "inner")
    else:
        joined = ranked.join(offsets, [*keys, "_block"], "left")
        for column in (*keys, order[0]):  # as in the inner join, which no null meets
            joined = joined.filter(F.col(column).isNotNull())
    return joined.withColumn(count_name, (F.coalesce("_before", F.lit(0)) + F.col("_rank")).cast("bigint")).drop(
        "_block", "_rank", "_before", "_large"
    )


def count_changelog(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    *,
    block: str | int = "1 minute",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One update per record with a non-null ``key``: ``(key, *keep, count)``
    where count is the key's running count in ``order``."""
    rows = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), *{*order, *keep})
    return running_count(rows, ["key"], order, block=block)


def latest_by_key(
    changelog: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "count",
    *,
    rising: bool = False,
) -> DataFrame:
    """The last update per key in ``order`` wins.

    ``max_by`` is an aggregate, so it is partially computed before the shuffle
    and a hot key costs one row per task. With ``rising=True`` (values that
    only grow along the order, such as absolute running counts) the last
    update is also the largest, and a plain ``max`` gives it with a hash
    aggregate instead of a sort-based one.
    """
    if rising:
        return changelog.groupBy(*keys).agg(F.max(F.col(value)).alias(value))
    ordering = F.struct(*[F.col(c) for c in order])
    return changelog.groupBy(*keys).agg(F.max_by(F.col(value), ordering).alias(value))
