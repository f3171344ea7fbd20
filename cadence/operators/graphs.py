"""Groups and long-run shares in graphs that are given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its group's least node) for every node of the links (``a``, ``b``).

    In each round every node learns the least node that its neighbours know of, and takes over what that one
    knows in turn, until nothing changes. Only nodes with a link are returned.
    """
    links = stored(_both_ways(links.select("a", "b").where("a <> b")).distinct(), "links")
    known = stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("group")).withColumnRenamed("a", "node"), "groups")
    while True:
        heard = (links.join(known, links["b"] == known["node"]).groupBy("a").agg(F.min("group").alias("heard"))
                 .withColumnRenamed("a", "node"))
        nearer = known.join(heard, "node").select("node", "group", F.least("group", "heard").alias("nearer"))
        leaders = known.select(F.col("node").alias("nearer"), F.col("group").alias("jump"))
        moved = stored(nearer.join(leaders, "nearer").select("node", "group", F.least("nearer", "jump").alias("new_group")), "groups")
        changed = not moved.where(F.col("group") != F.col("new_group")).isEmpty()
        known = moved.select("node", F.col("new_group").alias("group"))
        if not changed:
            return known


def walk_shares(nodes: DataFrame, moves: DataFrame, follow: float = 0.85, tolerance: float = 1e-10,
                rounds_per_test: int = 5) -> DataFrame:
    """``node`` and the ``share`` of time that an endless random walk spends there.

    With probability ``follow`` the walk takes one of the current node's ``moves`` (``source``, ``target`` and
    their count ``moves``), each equally likely; otherwise, and always from a node without moves, it goes to any
    node. Shares are improved in rounds until the sum of their changes is within ``tolerance``.
    """
    count = nodes.count()
    if not count:
        return nodes.select("node", F.lit(0.0).alias("share"))
    out = moves.groupBy("source").agg(F.sum("moves").alias("out"))
    steps = stored(moves.join(out, "source").select("source", "target", (F.lit(follow) * F.col("moves") / F.col("out")).alias("chance")), "steps")
    # a share is what moves bring, and an equal part of the rest for every node
    brought, rest = nodes.select("node", F.lit(0.0).alias("brought")).limit(0), 1.0 / count
    while True:
        before, rest_before = brought, rest
        for _ in range(rounds_per_test):
            share = F.coalesce("brought", F.lit(0.0)) + F.lit(rest)
            brought = stored(steps.join(brought, steps["source"] == brought["node"], "left")
                             .groupBy(F.col("target").alias("node")).agg(F.sum(share * F.col("chance")).alias("brought")), "shares")
            rest = (1.0 - (brought.agg(F.sum("brought")).first()[0] or 0.0)) / count
        change = brought.join(before.withColumnRenamed("brought", "earlier"), "node", "left").agg(
            F.sum(F.abs(F.col("brought") - F.coalesce("earlier", F.lit(0.0))))).first()[0] or 0.0
        if change + count * abs(rest - rest_before) <= tolerance:
            return nodes.join(brought, "node", "left").select("node", (F.coalesce("brought", F.lit(0.0)) + F.lit(rest)).alias("share"))
