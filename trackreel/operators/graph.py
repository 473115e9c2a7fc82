"""Connected components of a graph, as iterated Spark joins.

Each round links a node's larger neighbours to its least one, then a node and its smaller
neighbours to their least (the large-star and small-star steps of Kiveris et al., 2014). The
edges turn into stars around the least node of each component, in a number of rounds that grows
with the logarithm of its size. Every round is checkpointed, so the lineage stays short and a
lost executor repeats only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _contents(edges: DataFrame) -> tuple:
    """Number of edges and a checksum of them, to see whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node of ``edges`` (a, b); the root is the least node of its component."""
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    itself = stars.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    stars = stars.where("a != b")
    before, now = None, _contents(stars)
    while now != before:
        neighbours = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = neighbours.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        to_least = small.select("a", F.col("m").alias("b"))
        between = small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = to_least.unionByName(between).distinct().checkpoint()
        before, now = now, _contents(stars)
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root"))
    # A node that is linked to itself may have other links, which lead to a lesser node.
    return found.unionByName(roots).unionByName(itself).groupBy("node").agg(F.min("root").alias("root"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Map every left node of ``edges`` to the smallest left id of its
    component.  Returns (``left``, ``component``)."""
    e = edges.select(F.col(left).alias("node"), F.col(right).alias("through"))
    # All left nodes of a right node are linked to the least of them, so right nodes can go.
    linked = e.join(e.groupBy("through").agg(F.min("node").alias("a")), "through").select("a", F.col("node").alias("b"))
    return components(linked).select(F.col("node").alias(left), F.col("root").alias("component"))
