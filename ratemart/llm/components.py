"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.llm.common import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; the root is the smallest node it reaches.

    Each pass hangs the larger neighbours of a node, then the node itself, on the
    smallest node around it, until nothing moves. A step sorts the links by node and
    streams through them, so a node may have any number of neighbours.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v"), "links")
    before, neighbours = None, Window.partitionBy("u").orderBy("v")
    while True:
        now = edges.distinct().agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(30,0)"))).first()
        if now == before:
            return edges.unionByName(edges.select(F.col("v").alias("u"), "v")).distinct().toDF("node", "root")
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.select("u", "v", F.least("u", F.min("v").over(neighbours)).alias("m"), F.lag("v").over(neighbours).eqNullSafe(F.col("v")).alias("again"))
        large = large.where("v > u and not again").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = large.select("u", "v", F.min("v").over(neighbours).alias("m"), F.lag("v").over(neighbours).eqNullSafe(F.col("v")).alias("again"))
        # The link to the smallest neighbour stays; each other neighbour moves there.
        edges = stored(small.where("not again").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")), "links")
