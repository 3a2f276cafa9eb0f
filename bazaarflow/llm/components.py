"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.storage import cut_lineage


def _is_stars(edges: DataFrame) -> bool:
    """Whether each node points to one parent and no parent points further."""
    ends = edges.select(F.col("a").alias("n"), F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("child"), F.lit(1).alias("parent"))
    )
    roles = ends.groupBy("n").agg(F.sum("child").alias("child"), F.max("parent").alias("parent"))
    return roles.filter((F.col("child") > 1) | ((F.col("child") == 1) & (F.col("parent") == 1))).isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node of each node's component.

    Only nodes that are not the smallest of their component have a row; an
    absent node is its own component.  Edges with a null end and loops are
    ignored, and an empty table gives an empty result.

    Alternates two steps until the edges are stars.  In the first, every node
    ties its larger neighbours to its smallest one; in the second, its
    smaller neighbours.  Both keep the components and never add edges, so a
    node with very many neighbours costs no more than its edges, and rounds
    grow with the logarithm of the longest chain.
    """
    pairs = edges.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    )
    pairs = cut_lineage(pairs.distinct())
    while not _is_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (
            larger.join(least, "a")
            .filter(F.col("b") != F.col("m"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
        )
        pairs = cut_lineage(smaller.distinct())
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
