"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its smallest node.

    Each pass joins every node's larger neighbours, then its smaller ones, to
    the smallest node next to it, until nothing changes.  The number of passes
    grows with the logarithm of the longest chain, and each is cut from its
    lineage in the shared checkpoint folder.
    """
    def to_least(edges: DataFrame, larger: bool) -> DataFrame:
        """For node u with least neighbour m: link v to m, for u's larger (or smaller) neighbours v."""
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        moved = edges.join(least, "a")
        moved = moved.filter("b > a") if larger else moved.unionByName(least.select("a", F.col("a").alias("b"), "m"))
        return (moved.filter("b <> m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).distinct())

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = state(edges)
    while before[0]:
        edges = materialize(to_least(to_least(edges, True), False))
        after = state(edges)
        if after == before:
            break
        before = after
    stars = edges.groupBy("a").agg(F.min("b").alias("component"))
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (stars.select(F.col("a").alias("node"), "component")
            .unionByName(roots.select("node", F.col("node").alias("component"))))
