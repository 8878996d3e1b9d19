"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component for every node of ``links`` (a, b); a component is named by one of its nodes.

    Each round merges every node into the neighbour (or itself) that comes first in a
    random order drawn anew for the round, and links the merged nodes instead, until no
    link is left.  Chains and stars alike shrink by a constant share a round, so
    rounds grow with the logarithm of the longest path.  A node with very many links
    costs one partial minimum in every task.
    """
    left = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    merges = []
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(len(merges)), c).alias("order"), F.col(c).alias("node"))
        ends = left.select(F.col("a").alias("node"), order("b").alias("first")).unionAll(
            left.select(F.col("b").alias("node"), order("a").alias("first")))
        merged = stored(ends.groupBy("node").agg(F.min("first").alias("first")).select(
            "node", F.least("first", order("node"))["node"].alias("into")), "merged")
        merges.append(merged)
        of_a = merged.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        of_b = merged.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        moved = left.join(of_a, "a").join(of_b, "b").where("new_a <> new_b")
        left = stored(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                      .distinct(), "links")
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = merges[-1].withColumnRenamed("into", "component")
    for merged in reversed(merges[:-1]):
        later = named.select(F.col("node").alias("into"), "component")
        named = merged.join(later, "into", "left").select(
            "node", F.coalesce("component", "into").alias("component"))
    return named
