"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnscribe.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links``.

    ``links`` has columns ``id`` and ``linked``. Two steps alternate until nothing changes:
    every node connects its larger neighbours, then its smaller ones, to the smallest node
    it sees. Each keeps the components and flattens them towards stars around their
    smallest id, in a number of turns that grows with the logarithm of the longest chain.
    Only the count and checksum of the links reach the driver. Self links and null ids add
    nothing.
    """
    edges = stored(downward(links.where("id IS NOT NULL AND linked IS NOT NULL")))
    seen = None
    while (mark := checksum(edges)) != seen:
        seen = mark
        edges = stored(small_star(large_star(edges)))
    centres = edges.select(F.col("linked").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select("id", F.col("linked").alias("component")).unionByName(centres)


def downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return links.where("id <> linked").select(F.greatest("id", "linked").alias("id"), F.least("id", "linked").alias("linked")).distinct()


def checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "linked"))).first())


def large_star(edges: DataFrame) -> DataFrame:
    """Connects the larger neighbours of every node to the smallest of its neighbours and itself."""
    smallest = edges.groupBy("id").agg(F.min("linked").alias("least"))
    up = edges.select(F.col("linked").alias("id"), F.col("id").alias("larger"))
    moved = up.join(smallest, "id", "left").select(F.col("larger").alias("id"), F.coalesce("least", "id").alias("linked"))
    return moved.distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connects every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("id").agg(F.min("linked").alias("least"))
    moved = edges.join(smallest, "id").select(F.col("linked").alias("id"), F.col("least").alias("linked")).where("id <> linked")
    return moved.unionByName(smallest.select("id", F.col("least").alias("linked"))).distinct()
