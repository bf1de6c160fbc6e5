"""Connected components of a graph given as a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.llm.common import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``vertex`` and ``component``, its smallest reachable vertex, for every vertex of ``links`` (a, b).

    Each round hangs every vertex's larger neighbours, then its smaller ones, on the smallest. The
    number of links never grows, no vertex's links meet in one place, and the rounds needed grow
    with the logarithm of the longest path.
    """
    downward = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = scratch.store(downward(links)), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(smallest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        after = scratch.store(downward(hung))
        scratch.drop(links)
        links, state = after, after.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
