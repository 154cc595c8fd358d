"""Connected components of a large graph, without ever holding the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for all nodes in ``links`` (a, b); a component's id is its smallest node.

    Rounds of the large-star and small-star steps tie every node to smaller
    neighbours until only stars are left, which takes about log(n) rounds.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        after = saved(small, "links")
        state = [e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first() for e in (edges, after)]
        edges = after
        if state[0] == state[1]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
