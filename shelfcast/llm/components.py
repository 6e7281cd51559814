"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.landing import landed


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node by the smallest node it can reach.

    ``links`` has two columns of whole numbers, ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a null end are ignored. Returns ``node`` and
    ``component``, one row per node with at least one link to another node.

    Alternating large-star and small-star steps turn every component into a star around
    its smallest node in a number of rounds that grows with the logarithm of its size.
    Each step is a partial aggregate and a join, so no node's neighbours are gathered in
    one row, and each round's links are landed.
    """
    stars = landed(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .where("a <> b")), "links")
    state = _fingerprint(stars)
    while state[0]:
        stars = landed(_small_star(_large_star(stars)), "links")
        before, state = state, _fingerprint(stars)
        if before == state:
            break
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _distinct(links: DataFrame) -> DataFrame:
    return links.select("a", "b").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum; equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _distinct(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .where("a <> b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
    return _distinct(moved.union(smallest.select("a", F.col("m").alias("b"))))
