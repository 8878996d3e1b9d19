"""Groups of linked values: everything that can be reached through links, by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every value in a link, the smallest value that links reach from it: value, first.

    ``links`` has two columns of one type.  Each pass hangs the neighbours of every value on
    the smallest of them, first the larger ones and then the smaller ones, until all links
    point at the smallest member.  The number of passes grows with the logarithm of the longest
    chain.  Each pass is stored, so a lost executor costs one pass at most.
    """
    edges = stored(links.toDF("a", "b").where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(larger.distinct(), "links")
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = stored(smaller.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct(), "links")
        if following.count() == edges.count() and following.exceptAll(edges).isEmpty():
            break
        edges = following
    return edges.select(F.col("a").alias("value"), F.col("b").alias("first")).unionByName(
        edges.select(F.col("b").alias("value"), F.col("b").alias("first"))).distinct()
