"""Connected components of a link table, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.tables import stored


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; ``root`` is the smallest node reachable.

    Each round hangs the larger neighbours of every node on its smallest one,
    then does the same among the smaller neighbours.  Chains halve in length
    and a node with very many links only ever sends its minimum, so rounds
    grow with the logarithm of the longest chain.  Rows with a null end and
    links from a node to itself are ignored; no links give no rows.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("root")))
        .distinct(),
        "links",
    )
    while not _settled(edges):
        edges = stored(_smaller_to_lowest(_larger_to_lowest(edges)), "links")
    return edges


def _lowest(edges: DataFrame, end: str) -> DataFrame:
    """Every node's smallest neighbour, stored: Spark can then split the links of a hub when it joins the two."""
    return stored(edges.groupBy("node").agg(F.min(end).alias("low")), "lowest")


def _larger_to_lowest(edges: DataFrame) -> DataFrame:
    around = edges.union(edges.select("root", "node")).toDF("node", "other")
    lowest = _lowest(around, "other")
    return (
        around.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("node"), F.least("node", "low").alias("root"))
        .distinct()
    )


def _smaller_to_lowest(edges: DataFrame) -> DataFrame:
    lowest = _lowest(edges, "root")
    moved = F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root"))
    return edges.join(lowest, "node").select(moved.alias("node"), F.col("low").alias("root")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root and no root hangs on another."""
    ends = edges.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        edges.select("root", F.lit(0), F.lit(1))
    )
    seen = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return seen.where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()
