"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatwise.llm.staging import staged


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one centre, centres being their own."""
    centres = edges.union(edges.select("b", "b")).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
    return centres.where("low < high").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, its component's smallest node, for the edges (``a``, ``b``).

    Every round links the larger neighbours of each node to the smallest neighbour, then
    does the same with the smaller ones, until each component is a star around its
    smallest node.  Edges never outnumber those of the input, and a node with very many
    of them is aggregated in part before each shuffle.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    edges = staged(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        lows = smallest(up)
        down = up.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(down.union(lows.select("a", F.col("low").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(edges.select("b", "b").distinct())
