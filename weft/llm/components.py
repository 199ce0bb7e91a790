"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import stable


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a``, ``b``, both long), root the smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours, then every
    node's smaller ones, are linked to its smallest neighbour. Links never grow in number, the
    rounds grow with the logarithm of a component's width, and each round is written to the
    checkpoint folder. A node with very many links costs no more than its links: the smallest
    neighbour comes from a pre-aggregated minimum that is joined back. Self-links, repeated
    links and nulls are ignored; nodes with no other link are not returned.
    """
    edges = stable(_distinct(edges.where("a <> b")))
    before = None
    while True:
        size = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("h")).first()
        if size == before or not size["n"]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = size
        edges = _link_to_smallest(edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                                  larger=True)
        edges = _link_to_smallest(edges, larger=False)
        edges = stable(edges)


def _distinct(edges: DataFrame) -> DataFrame:
    """Every link once, from the larger node ``a`` to the smaller ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _link_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = edges.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select("b", "least").unionAll(smallest.select("a", "least")).toDF("a", "b")
    return _distinct(moved.where("a <> b"))
