"""Per-market ranks, moments and scores computed without putting a whole market into one task.

``rank()`` over a window partitioned by market would sort every entry of a market in a single task,
and the Global market holds the whole catalogue. A rank only depends on how many entries have a
larger value, so entries are first collapsed to their distinct (market, this week, last week) pairs
(a long-tailed play distribution has few of them), ranked by running counts over those pairs, and
joined back.

The velocity score of an entry depends only on its market and its two weekly play counts, so it is
computed once per distinct (market, streams_tw, streams_lw) combination, with weighted running sums
and moments over those pairs, and the wide entry rows are joined to the scores once. The join is
null-safe because a NULL market (an unknown country) and a NULL week are values of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_on(left: str, right: str, columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def _attach(df: DataFrame, other: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return (
        df.alias("l").join(other.alias("r"), null_safe_on("l", "r", keys), "inner")
        .select("l.*", *[F.col(f"r.{c}") for c in columns])
    )


def _rank(market: Sequence[str], value: str, weight: str) -> Column:
    """1 + weight of the market's strictly larger values, over rows holding one value each per weight."""
    upto = Window.partitionBy(*market).orderBy(F.col(value).desc_nulls_last()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same = Window.partitionBy(*market, value)
    return (F.sum(weight).over(upto) - F.sum(weight).over(same) + 1).cast("long")


def ranked_pairs(entries: DataFrame, market: Sequence[str]) -> DataFrame:
    """Distinct (market, streams_tw, streams_lw) with their entry count and both ranks.

    Both ranks are running sums over the market's pairs, so the pairs are shuffled once, by market;
    a market's pairs are bounded by its distinct (this week, last week) play combinations, not by
    its entry count.
    """
    market = list(market)
    pairs = entries.groupBy(*market, "streams_tw", "streams_lw").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.select("*", _rank(market, "streams_tw", "_n").alias("rank_tw"),
                        _rank(market, "streams_lw", "_n").alias("rank_lw"))


def weighted_moments(pairs: DataFrame, market: Sequence[str], value: str, weight: str,
                     mean_column: str, std_column: str) -> DataFrame:
    """Adds the market's mean and sample standard deviation of ``value``, each row counted ``weight`` times.

    Two passes (mean, then squared deviations) keep the deviation exact for equal values. Both are
    windows over the market, which the pairs are already partitioned by.
    """
    whole = Window.partitionBy(*market)
    w, x = F.col(weight), F.col(value)
    with_mean = pairs.withColumn("_count", F.sum(w).over(whole)).withColumn(
        mean_column, F.sum(w * x).over(whole) / F.col("_count"))
    with_spread = with_mean.withColumn("_squares", F.sum(w * (x - F.col(mean_column)) ** 2).over(whole))
    std = F.when(F.col("_count") > 1, F.sqrt(F.col("_squares") / (F.col("_count") - 1)))
    return with_spread.withColumn(std_column, std).drop("_count", "_squares")


def least_plays(pairs: DataFrame, market: Sequence[str]) -> DataFrame:
    """Per market, the fewest plays this week among ``pairs``; 0 if one of them has none.

    Cut ``pairs`` by ``rank_tw`` first: an entry then ranks within the cut if it has that many plays. There is one
    row per market, however many plays there are, so the result is small enough to be sent to every task.
    """
    return pairs.groupBy(*market).agg(F.min(F.coalesce("streams_tw", F.lit(0))).alias("least"))


def with_least_plays(rows: DataFrame, least: DataFrame, market: Sequence[str], plays: str) -> DataFrame:
    """The rows whose ``plays`` reach the least number of their market."""
    joined = _attach(rows, F.broadcast(least), market, ["least"])
    return joined.where(F.coalesce(plays, F.lit(0)) >= F.col("least")).drop("least")


def attach_to_entries(entries: DataFrame, pairs: DataFrame, market: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Joins per-pair results back to every entry of the pair."""
    return _attach(entries, pairs, [*market, "streams_tw", "streams_lw"], columns)
