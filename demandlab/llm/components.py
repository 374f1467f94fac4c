"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.llm.storage import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``node`` has one edge and is no other edge's ``low``, which then is the lowest of its component."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("upper")),
                                          F.struct(F.col("low").alias("end"), F.lit(0).alias("upper")))).alias("e"))
    uppers = ends.groupBy("e.end").agg(F.sum("e.upper").alias("uppers"), F.min("e.upper").alias("least"))
    return not uppers.agg(F.count_if((F.col("uppers") > 1) | (F.col("uppers") > 0) & (F.col("least") == 0))).first()[0]


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Per ``u``, the lowest of itself and its neighbours ``v``, beside each neighbour."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, low``: each node of the edges ``node, low`` with the lowest node it can reach.

    Alternates large-star and small-star steps, which point neighbours at the
    lowest known node until every component is a star.  Each step keeps at
    most one row an edge, and no component is ever gathered in one task.
    Nodes that are the lowest of their component are left out.
    """
    edges = stored(edges.where("node != low").select(
        F.greatest("node", "low").alias("node"), F.least("node", "low").alias("low")).distinct(), "edges")
    while not _are_stars(edges):
        both = edges.select(F.col("node").alias("u"), F.col("low").alias("v")).union(
            edges.select(F.col("low").alias("u"), F.col("node").alias("v")))
        large = _to_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_lowest(large)
        edges = stored(small.select(F.col("v").alias("node"), F.col("m").alias("low")).union(
            small.select(F.col("u").alias("node"), F.col("m").alias("low"))).where("node != low").distinct(), "edges")
    return edges
