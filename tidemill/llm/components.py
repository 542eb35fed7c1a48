"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.checkpoints import saved


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Point the neighbours of every node ``a`` (those that ``keep`` names) at its smallest one."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("of", "least"))
    near = edges.join(least, edges.a == least.of)
    if keep == "larger":
        near = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return near.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge ``a``-``b``.

    Alternates two steps that keep the graph connected while it shrinks to stars:
    larger neighbours move to a node's smallest neighbour, then smaller ones do.
    Their number grows with the logarithm of the longest path.  Edges of a node
    to itself, repeated edges and an empty table are fine.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # done when every node has either one neighbour, a smaller one, or only larger ones
        smaller, larger = F.count_if(F.expr("b < a")), F.count_if(F.expr("b > a"))
        if both.groupBy("a").agg(smaller.alias("smaller"), larger.alias("larger")).where(
                "smaller > 1 OR smaller = 1 AND larger > 0").isEmpty():
            break
        edges = saved(_to_smallest(saved(_to_smallest(both, "larger")), "smaller"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
