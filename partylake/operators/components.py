"""Connected components of a graph of links, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylake.sources.sinks import stored


def _star(links: DataFrame) -> DataFrame:
    """Points the larger neighbours of every node, then the smaller ones and itself, to the smallest.

    ``links`` holds (a, b) with a > b.  Only minima are aggregated by node, so
    a node with very many links is combined before the shuffle.
    """
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
    large = (both.where("v > u").join(least, F.col("u") == F.col("of"))
             .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
    root = large.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), "m")
    small = large.join(root, F.col("a") == F.col("of")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(root.select(F.col("of").alias("a"), F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest ones.

    ``links`` has two columns of IDs in any order; links to oneself and null
    IDs are ignored.  Each round is stored; the number of rounds grows with
    the logarithm of the longest path.
    """
    x, y = (F.col(f"`{c}`") for c in links.columns)
    now = stored(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, now = state, stored(_star(now), "links")
