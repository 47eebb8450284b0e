"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boreline.session import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest of them and the node itself.

    With ``larger_only`` those above the node move there, otherwise the node
    and those below it.  Only the smallest neighbour is grouped per node, so
    a node of very many edges is no burden to one task.
    """
    sides = edges if not larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    moved = (sides.join(least, "a").where((F.col("b") > F.col("a")) if larger_only else F.lit(True))
             .select(F.col("b").alias("a"), F.col("_least").alias("b")))
    if not larger_only:
        moved = moved.unionByName(least.select("a", F.col("_least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node hangs on one smaller node that itself hangs on none."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node it is linked to, directly or not.

    Alternates two steps that shorten all paths at once, until each node hangs
    on its component's smallest one; a chain of n nodes takes about log n
    rounds.  Nodes are of any type that sorts.  Returns ``node`` and
    ``component``; an edge from a node to itself gives no row.
    """
    ordered = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = materialize(ordered(edges).where(F.col("a") != F.col("b")).distinct(), "components")
    while not _settled(edges):
        edges = materialize(_to_smallest(ordered(_to_smallest(edges, True)), False), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
