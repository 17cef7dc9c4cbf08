"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component: ``node, component``.

    ``edges`` has columns ``a`` and ``b``. Nodes without an edge to another node
    are left out. Each round ties the larger neighbours of every node to its least
    neighbour, then the smaller ones; the number of rounds grows with the logarithm
    of the graph. Rounds are written as tables, and nodes with many neighbours are
    joined, never collected.
    """
    def mark(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .filter("a != b").distinct(), "links")
    before, after = None, mark(now)
    while before != after:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(small.union(least).distinct(), "links")
        before, after = after, mark(now)
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
