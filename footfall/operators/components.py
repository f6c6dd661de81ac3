"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.core import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame, *, cut: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """The smallest node that each node can reach: ``id`` and ``component``.

    ``links`` has the numbers ``a`` and ``b``.  Nodes that are the smallest of
    their component, and so link to none smaller, aren't listed.  Rounds go on
    until every node is linked to the smallest one alone, which takes a number
    of rounds that grows with the logarithm of the graph's size.  ``cut`` stores
    the links after each round.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen = cut(edges), None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        edges, seen = cut(_small_star(_large_star(edges))), state
