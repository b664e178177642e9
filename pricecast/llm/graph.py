"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.sources.storage import checkpointed


def _hang_below(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours of each node below the smallest of them: the larger ones, or the smaller ones and itself."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        ends = ends.union(ends.select("b", "a"))
    lowest = ends.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = ends.join(lowest, "a")
    if both_ways:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", "low"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has long columns a and b. Links are hung below ever smaller nodes,
    first among larger and then among smaller neighbours, until nothing moves;
    the number of passes grows with the logarithm of the number of nodes. Every pass is
    checkpointed, so a lost executor costs one pass. Nodes without links are absent.
    """
    now = checkpointed(links.where(F.col("a") != F.col("b")).select("a", "b"))
    mark = None
    while True:
        now = checkpointed(_hang_below(_hang_below(now, True), False))
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = state
