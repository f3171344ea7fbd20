"""Connected components of a graph given as links, by joins that halve distances in every round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import stored



def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _nearest(links: DataFrame) -> DataFrame:
    """The least neighbour of each node. Stored, so that the join after it can split a hot node's rows."""
    return stored(links.groupBy("a").agg(F.min("b").alias("least")), "nearest")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), component being its least node.

    Each round first links every node's larger neighbours to its least one, then every node and its
    smaller neighbours; links that no longer change form stars around the least nodes.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        all_ways = _both_ways(links)
        larger = (all_ways.join(_nearest(all_ways), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a <> b").distinct())
        larger = stored(larger, "links")
        least = _nearest(larger)
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        links = stored(smaller, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
