"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifeed.llm.text import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node each node of ``edges`` (a, b) is connected to.

    Every round hangs each node's larger neighbours, then its smaller ones, under its smallest
    neighbour. The graph becomes a set of stars in about log(longest path) rounds. Neighbour
    lists are only ever reduced to their minimum, so a hub with a third of all edges is no
    harder than the rest.
    """
    edges = written(_down(edges), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = _down(both.join(low, "a").where("b > a").select("b", F.col("low").alias("a")))
        low = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(low, "b")
        new = written(_down(small.select(F.col("low").alias("a"), "b").unionByName(
            small.select(F.col("low").alias("a"), F.col("a").alias("b")))), "edges")
        if _fingerprint(new) == _fingerprint(edges):
            stars = new.select(F.col("b").alias("node"), F.col("a").alias("component"))
            return stars.unionByName(stars.select(F.col("component").alias("node"),
                                                  "component").distinct())
        edges = new


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges with the smaller node first, loops removed."""
    return (edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
