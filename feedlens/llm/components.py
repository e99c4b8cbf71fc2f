"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``(a, b)`` edges with the smallest node it reaches.

    Returns ``id, component``.  Alternating large-star and small-star steps
    hang all nodes onto the smallest neighbour until nothing changes; a node
    with very many neighbours is only ever aggregated or split by the join,
    never held by one task.  Each round is checkpointed to the shared folder.
    """
    def mark(stars: DataFrame) -> tuple:
        return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def hang(arcs: DataFrame, keep: str) -> DataFrame:
        lowest = arcs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        joined = arcs.join(lowest, "a")
        return joined.where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))

    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars = stars.checkpoint()
    before, after = None, mark(stars)
    while after != before:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both, "b > a").where("a > b").distinct()
        small = hang(large, "b > low").union(
            large.groupBy("a").agg(F.min("b").alias("b"))).where("a > b").distinct()
        stars = small.checkpoint()
        before, after = after, mark(stars)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
