"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` holds pairs (a, b) in any direction. In each round every node's
    neighbours are linked to the smallest of them, first the larger ones and
    then the smaller, until all nodes point straight at their smallest. Rounds
    grow with the logarithm of the longest path; each is checkpointed.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    now = links.select(low.alias("a"), high.alias("b")).where("a < b").distinct().checkpoint()
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("least").alias("a"), "b").where("a < b").distinct()
        # Now the smaller neighbours of each node: all of them and the node point at the smallest.
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        moved = large.join(least, "b").select(F.explode(F.array("a", "b")).alias("b"), F.col("least").alias("a"))
        now = moved.select("a", "b").where("a < b").distinct().checkpoint()
        figures = now.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if figures == seen:
            break
        seen = figures
    leaders = now.select("a").distinct().select(F.col("a").alias("node"), F.col("a").alias("component"))
    return now.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(leaders)
