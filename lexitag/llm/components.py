"""Connected components of a table of links, found by Spark joins with logarithmically many rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitag.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest reachable node) for every node of ``links`` (columns ``a, b``).

    Each round links all larger neighbours of a node to its smallest neighbour, then all smaller ones
    likewise, until every node points at its component's smallest node. A node's neighbours are never
    collected: the smallest is an aggregate that is joined back, so a node with very many links is split
    like any skewed join. Loops and repeated links are harmless.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest.withColumn("low", F.least("low", "a")), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.col("b").alias("x"), "low")
                 .where("x <> low").select(F.col("x").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = now
