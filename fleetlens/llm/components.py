"""Connected components of a graph given as pairs, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each node with the least of itself and its neighbours; ``edges`` are (a, b), seen from a."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (columns a and b, bigint) with ``root``, the least node it is connected to.

    Large-star and small-star steps in turn hang nodes onto ever smaller ones
    until nothing changes, in about the logarithm of the graph's diameter steps.
    Minima are aggregated before they are shuffled, so a hub is no hot spot.
    """
    edges = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    print_of = lambda e: tuple(e.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
    mark = print_of(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = _least_neighbour(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.toDF("a", "b"))
        edges = stored(small.filter("a != b").distinct(), "links")
        before, mark = mark, print_of(edges)
        if mark == before:
            roots = edges.toDF("node", "root")
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
