"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: every node's larger, then its smaller neighbours move to its smallest one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where("a != b").distinct())
    # Every row now points from a node to a smaller one.
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(least, "a")
    return (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its
    smallest node. Nodes without a link are left out; so are null ends.

    Alternates between moving larger and smaller neighbours to the smallest one until
    nothing changes. The table never grows beyond the number of links, and a node with
    very many links costs one row for each.
    """
    links = staged(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, links = state, staged(_towards_smallest(links), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b"), F.col("b"))).distinct())
