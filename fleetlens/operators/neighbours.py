"""The row before or after each row of its key, and the latest mark before it.

A window over a whole key would sort all rows of a hot key in one task. Rows are cut
into time blocks instead. Inside a block an ordinary window finds the neighbour; the
first (or last) row of a block gets the edge of the nearest other block of its key,
from a small table with one row per key and block.

Each function reads its input twice, so give it a stored one (``fleetlens.session.stage``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.time import block_number


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    name: str = "previous",
    *,
    following: bool = False,
    block: str | int = "1 hour",
) -> DataFrame:
    """Add ``name``, a struct of the ``values`` of the row before this one (or after it, if
    ``following``) among the rows with the same ``keys``; null where there is none.

    ``order`` must tell all rows of a key apart; its first column is a timestamp without nulls,
    cut into blocks of width ``block``.
    """
    value, place = F.struct(*values), F.struct(*order)
    blocked = df.withColumn("_block", block_number(F.col(order[0]), block))
    within, across = Window.partitionBy(*keys, "_block").orderBy(*order), Window.partitionBy(*keys).orderBy("_block")
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = blocked.groupBy(*keys, "_block").agg(edge(value, place).alias("_edge"))
    carried = edges.select(*keys, "_block", step("_edge").over(across).alias("_carried"))
    near = blocked.withColumn("_near", step(value).over(within))
    return near.join(carried, [*keys, "_block"]).withColumn(name, F.coalesce("_near", "_carried")).drop("_block", "_near", "_carried")


def with_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, *, block: str | int = "1 hour") -> DataFrame:
    """Add ``name``, the largest ``value`` up to and including this row in ``order`` among the
    rows with the same ``keys``. For values that rise along the order, with nulls between
    them, that is the latest one. ``order`` and ``block`` are as in :func:`with_neighbour`.
    """
    blocked = df.withColumn("_block", block_number(F.col(order[0]), block))
    within, across = Window.partitionBy(*keys, "_block").orderBy(*order), Window.partitionBy(*keys).orderBy("_block")
    totals = blocked.groupBy(*keys, "_block").agg(F.max(value).alias("_max"))
    before = totals.select(*keys, "_block", F.max("_max").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    near = blocked.withColumn("_near", F.max(value).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    return near.join(before, [*keys, "_block"]).withColumn(name, F.greatest("_near", "_before")).drop("_block", "_near", "_before")
