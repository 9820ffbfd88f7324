"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """`links` (a, b) to one row (node, component) per linked node; the component is its smallest node.

    Rounds of two steps, each a grouped minimum and a join: every node's larger
    neighbours attach to its smallest neighbour, then its smaller ones do.  Stars are
    left in the end.  Links only ever shrink in number, each round is saved in the
    shared folder, and a node with very many links is split like any skewed join key.
    """
    def attach(directed: DataFrame) -> DataFrame:
        """(u, v) with the smallest of u and its v: v, and u itself, attach to it."""
        least = directed.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = directed.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return moved, least

    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    before = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        moved, _ = attach(both)
        larger = moved.where("a > b").distinct()
        moved, least = attach(larger.select(F.col("a").alias("u"), F.col("b").alias("v")))
        smaller = moved.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        links = saved(smaller.where("a > b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
