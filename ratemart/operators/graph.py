"""Breadth-first search over an edge DataFrame.

Each round joins the current frontier with the edges and removes nodes already
reached, so every round is one distributed join. The reached set is written to
the shared checkpoint folder each round, which keeps the plan short however
many rounds the search takes and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shortest_hops(edges: DataFrame, start: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest edges from ``start`` to every reachable node, as ``(node, hops)``.

    ``edges`` is directed; pass both directions for an undirected graph. The
    start node is reached with 0 hops even when it has no edges.
    """
    spark = edges.sparkSession
    links = edges.select(F.col(src).alias("_from"), F.col(dst).alias("node")).where(
        F.col("_from").isNotNull() & F.col("node").isNotNull()
    ).distinct().checkpoint()
    reached = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = reached
    for hops in count(1):
        step = (
            frontier.select(F.col("node").alias("_from"))
            .join(links, "_from")
            .select("node")
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .select("node", F.lit(hops).alias("hops"))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached
