"""Connected components of a set of links, across the cluster."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """node and component (the smallest node reachable) of every node that ``links`` (a, b) names.

    Each round hangs the larger neighbours of a node below its smallest
    neighbour, then the smaller ones; the links end up as one star for each
    component, after a number of rounds that grows with the logarithm of its
    size.  A round is an aggregation and a join, so a node with very many links
    is summed before the shuffle and split in the join.  ``keep`` stores each
    round's links where all executors can read them, which cuts the lineage.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .filter("a > b").distinct())
    before, now = None, _state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").filter("b > a") \
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b"))
        edges = keep(small.union(least).distinct())
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
