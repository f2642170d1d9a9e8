"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .settle import settle


def connected_components(links: DataFrame) -> DataFrame:
    """(id, group) for every id in the links (a, b); group is the smallest id it is linked to.

    Links are rewired to smaller neighbours, to those of larger ones first and then among smaller
    ones, until every id hangs on the smallest of its component. Each step costs in proportion to
    the number of links, however they are spread.
    """
    edges = settle(links.where("a <> b").distinct())
    state = None
    while True:
        ways = edges.select("a", "b").union(edges.select("b", "a"))
        large = rewired(ways, "b > a")
        small = rewired(
            large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "true"
        )
        edges = settle(small.distinct())
        # Equal counts and hashes of two steps' links: nothing moved.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))


def rewired(ways: DataFrame, moved: str) -> DataFrame:
    """Hang the neighbours b of each a, where `moved` holds, and a itself, on a's smallest one."""
    smallest = ways.groupBy("a").agg(F.min("b").alias("least"))
    smallest = smallest.select("a", F.least("a", "least").alias("least"))
    neighbours = ways.join(smallest, "a").where(moved).select(F.col("b").alias("a"), "least")
    both = neighbours.union(smallest).where("a <> least")
    return both.select("a", F.col("least").alias("b"))
