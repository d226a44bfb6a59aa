"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themelens.llm.common import saved


def _point(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node ``u`` to the smallest of them instead of to ``u``.

    ``upward`` takes the neighbours larger than ``u``, otherwise the smaller
    ones and ``u`` itself. Both keep the components as they are.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    if not upward:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    if upward:
        moved = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = both.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected edges ``u, v`` that is not a root itself.

    The root is the smallest node of the component. Edges are turned in
    alternation to the smallest larger-side and smaller-side neighbour until
    every node points to its root; the number of steps grows with the logarithm
    of the number of nodes. Loops and repeated edges are ignored.
    """
    edges, before = edges.where("u <> v"), None
    while True:
        edges = saved(_point(_point(edges, upward=True), upward=False), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state
