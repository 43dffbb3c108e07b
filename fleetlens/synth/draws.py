"""Repeatable random draws as Column expressions.

A draw is a 64-bit hash of ``(seed, field path, ids...)``: the same seed gives
the same value for the same row whatever the partitioning, and two fields (or
two positions of an array) draw independently because their paths differ.
``rand(seed)`` is not used, since its values change with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2**53)


def draw(seed: int, path: str, ids: Sequence[Column]) -> Column:
    """A signed 64-bit hash of ``(seed, path, *ids)``."""
    return F.xxhash64(F.lit(int(seed)), F.lit(path), *ids)


def unit(h: Column) -> Column:
    """A hash scaled to a double in ``[0, 1)``."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def pick(h: Column, n: int | Column) -> Column:
    """A hash reduced to an index in ``[0, n)``."""
    return F.pmod(h, n if isinstance(n, Column) else F.lit(int(n)))
