"""Connected components of a graph given as an edge table.

Alternates two rewritings that keep components: every node hands its larger neighbours to
its smallest one, then its smaller neighbours. Each pass is an aggregation by minimum, which
Spark combines before the shuffle, and a join that it can split, so a node with very many
edges is no single task. The edges end as stars around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.runtime import materialize, new_workspace


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``root`` for every node that is not its component's smallest.
    Repeated links, links in both directions and loops change nothing; rows with a NULL
    end are ignored. The number of passes grows with the logarithm of the longest chain.
    """
    path = new_workspace(links.sparkSession, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, turn = materialize(edges, f"{path}/0"), None, 0
    while True:
        # Order-free sums stand still once a pass changes nothing.
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        edges = materialize(_small_star(_large_star(edges)), f"{path}/{turn}")
