"""Trending charts: weekly pivot, changes, shares, ranks and the rank-adjusted velocity score.

The score of an entry, within its market and over all of the market's entries:

    move  = asinh(min(rank_lw, cap) - min(rank_tw, cap))
    z     = (move - mean(move)) / stddev_samp(move)          NULL if the deviation is 0 or NULL
    raw   = z / asinh(min(rank_tw, rank_lw))
    score = 0 if raw > 0 and (streams_tw < streams_lw or rank_tw > rank_lw), otherwise raw

Entries without last-week plays are scored with their tied-last LW rank; the rank is masked only in
the displayed columns. The top-k cut comes after scoring, because the moments need every entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import MAIN_FEED, DateLike, Feed, damped, ratio
from cadence.operators.ranking import attach_to_entries, ranked_pairs, weighted_moments, with_least_plays
from cadence.operators.velocity import report_window, spread_over_report_dates

ENTRY_COLUMNS = ("report_date", "isrc", "artist_id", "resource_rollup_id", "track_artist", "track_title",
                 "country_code", "country_name")
REGION_COLUMNS = ("region_dma_code", "dma_name")
COUNTRY_MARKET = ("report_date", "country_code")
REGION_MARKET = ("report_date", "country_code", "region_dma_code")

# Countries whose own subdivisions make a main-feed region chart, besides US media markets.
REGION_COUNTRIES = ("AR", "AU", "BE", "BR", "DE", "DK", "ES", "FI", "FR", "GB", "IT", "MX", "NL", "NO", "SE")

DEFAULT_TOP_K = 2000
DEFAULT_RANK_CAP = 5000


def weekly_entries(base: DataFrame, measures: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Sums each measure per entry into ``<m>_tw`` and ``<m>_lw``; an absent week stays NULL."""
    week = F.col("week")
    aggs = []
    for m in measures:
        aggs.append(F.sum(F.when(week == "TW", F.col(m))).alias(f"{m}_tw"))
        aggs.append(F.sum(F.when(week == "LW", F.col(m))).alias(f"{m}_lw"))
    return base.groupBy(*keys).agg(*aggs)


def scored_pairs(entries: DataFrame, market: Sequence[str], rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Ranks, transformed_diff and rank_adj_score per distinct (market, streams_tw, streams_lw)."""
    pairs = ranked_pairs(entries, market)
    cap = F.lit(rank_cap)
    pairs = pairs.withColumn(
        "transformed_diff", damped(F.least(F.col("rank_lw"), cap) - F.least(F.col("rank_tw"), cap))
    )
    pairs = weighted_moments(pairs, market, "transformed_diff", "_n", "_mean", "_std")
    divider = damped(F.least(F.col("rank_tw"), F.col("rank_lw")))
    raw = F.when(
        F.col("_std") != 0,
        (F.col("transformed_diff") - F.col("_mean")) / F.col("_std") / divider + F.lit(0.0),
    )
    falling = (F.col("streams_tw") < F.col("streams_lw")) | (F.col("rank_tw") > F.col("rank_lw"))
    score = F.when((raw > 0) & falling, F.lit(0.0)).otherwise(raw)
    return pairs.withColumn("rank_adj_score", score).drop("_mean", "_std", "_n")


def score_entries(entries: DataFrame, market: Sequence[str], rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Adds rank_tw, rank_lw (unmasked), transformed_diff and rank_adj_score to every entry."""
    return attach_to_entries(entries, scored_pairs(entries, market, rank_cap), market,
                             ["rank_tw", "rank_lw", "transformed_diff", "rank_adj_score"])


def _chart_columns(feed: Feed, keys: Sequence[str], invert_rank_change: bool = False) -> list:
    cols = [F.col(k) for k in keys]
    streams_change = F.col("streams_tw") - F.col("streams_lw")
    cols += [F.col("streams_tw"), F.col("streams_lw"), streams_change.alias("streams_change")]
    for m in feed.chart_order:
        tw, lw = F.col(f"streams_{m}_tw"), F.col(f"streams_{m}_lw")
        change = tw - lw
        cols += [tw, lw, change.alias(f"streams_{m}_change"),
                 ratio(change, streams_change).alias(f"streams_{m}_change_perc")]
    cols += [
        ratio(F.col("streams_collection_tw"), F.col("streams_tw")).alias("collection_perc"),
        ratio(F.col("streams_playlist_tw"), F.col("streams_tw")).alias("playlist_perc"),
    ]
    has_lw = F.col("streams_lw").isNotNull()
    cols += [
        F.col("rank_tw"),
        F.when(has_lw, F.col("rank_lw")).alias("rank_lw"),
        F.when(has_lw, (F.col("rank_tw") - F.col("rank_lw")) if invert_rank_change
               else (F.col("rank_lw") - F.col("rank_tw"))).alias("rank_change"),
        F.col("rank_adj_score"),
    ]
    return cols


def trending_chart(base: DataFrame, feed: Feed = MAIN_FEED, regions: bool = False,
                   top_k: int = DEFAULT_TOP_K, rank_cap: int = DEFAULT_RANK_CAP,
                   invert_rank_change: bool = False) -> DataFrame:
    """The country (or, with ``regions``, the region) chart of every report date in ``base``.

    Entries are summed over the finer market levels; a market is a (report date, country) or a
    (report date, country, region). Keeps ``rank_tw <= top_k``, ties included. ``rank_change`` is
    ``rank_lw - rank_tw`` (positive means climbing); ``invert_rank_change`` gives the opposite sign
    for consumers that expect ``rank_tw - rank_lw``.
    """
    return chart_of_entries(chart_entries(base, feed, regions), feed, regions, top_k, rank_cap, invert_rank_change)


def _entry_keys(regions: bool) -> list[str]:
    return [*ENTRY_COLUMNS, *(REGION_COLUMNS if regions else ())]


def chart_entries(base: DataFrame, feed: Feed = MAIN_FEED, regions: bool = False) -> DataFrame:
    """The entries of the country or region chart with both weeks' plays by source, not yet ranked."""
    return weekly_entries(base, ["streams", *[f"streams_{m}" for m in feed.chart_order]], _entry_keys(regions))


def range_entries(daily: DataFrame, metadata: DataFrame, feed: Feed, regions: bool, start: DateLike, end: DateLike,
                  least: DataFrame | None = None) -> DataFrame:
    """As ``chart_entries``, for every report date in [start, end), from daily market counts.

    The catalogue is attached to the finished entries. Rows dealt out by isrc stay in their tasks. With ``least``,
    as ``least_plays`` gives it, only entries with that many plays this week are made.
    """
    daily = report_window(daily, start, end)
    if regions:
        daily = valid_regions(daily, REGION_COUNTRIES if feed is MAIN_FEED else None)
    keys = ["report_date", "isrc", "country_code", "country_name", *(REGION_COLUMNS if regions else ())]
    measures = ["streams", *[f"streams_{m}" for m in feed.chart_order]]
    market = REGION_MARKET if regions else COUNTRY_MARKET
    if least is not None:
        # A track with too few plays in all days together is in no chart: most tracks of a large market.
        places = list(market[1:])
        lowest = least.groupBy(*places).agg(F.min("least").alias("least"))
        in_all = F.sum("streams").over(Window.partitionBy("isrc", *places))
        daily = with_least_plays(daily.withColumn("in_all", in_all), lowest, places, "in_all").drop("in_all")
    entries = weekly_entries(spread_over_report_dates(daily, start, end), measures, keys)
    if least is not None:
        entries = with_least_plays(entries, least, market, "streams_tw")
    entries = entries.join(metadata, "isrc")
    return entries.select(*_entry_keys(regions), *[f"{m}_{week}" for m in measures for week in ("tw", "lw")])


def chart_of_entries(entries: DataFrame, feed: Feed = MAIN_FEED, regions: bool = False, top_k: int = DEFAULT_TOP_K,
                     rank_cap: int = DEFAULT_RANK_CAP, invert_rank_change: bool = False) -> DataFrame:
    """The chart of ``entries``, which are read twice: for the ranks and for the rows shown.

    Store entries that are dear to compute before ranking them.
    """
    scores = scored_pairs(entries, REGION_MARKET if regions else COUNTRY_MARKET, rank_cap)
    return chart_of_scores(entries, scores, feed, regions, top_k, invert_rank_change)


def chart_of_scores(entries: DataFrame, scores: DataFrame, feed: Feed = MAIN_FEED, regions: bool = False,
                    top_k: int = DEFAULT_TOP_K, invert_rank_change: bool = False) -> DataFrame:
    """The chart of ``entries`` by the ranks and scores of their play pairs, as ``scored_pairs`` gives them."""
    scored = attach_to_entries(entries, scores.where(F.col("rank_tw") <= top_k), REGION_MARKET if regions else COUNTRY_MARKET,
                               ["rank_tw", "rank_lw", "transformed_diff", "rank_adj_score"])
    return scored.select(*_chart_columns(feed, _entry_keys(regions), invert_rank_change))


def velocity_scores(base: DataFrame, rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Score of every country-level entry, before any top-k cut, with rank_lw unmasked."""
    keys = ["report_date", "country_code", "country_name", "isrc", "artist_id", "resource_rollup_id",
            "track_artist", "track_title"]
    scored = score_entries(weekly_entries(base, ["streams"], keys), COUNTRY_MARKET, rank_cap)
    return scored.select(*keys, "streams_tw", "streams_lw", "rank_tw", "rank_lw", "transformed_diff",
                         "rank_adj_score")


def market_ranks(base: DataFrame) -> DataFrame:
    """This-week and last-week rank of every country-level entry, with no top-k cut."""
    keys = ["report_date", "country_code", "isrc", "artist_id", "resource_rollup_id", "track_artist",
            "track_title", "country_name"]
    entries = weekly_entries(base, ["streams"], keys)
    ranked = attach_to_entries(entries, ranked_pairs(entries, COUNTRY_MARKET), COUNTRY_MARKET, ["rank_tw", "rank_lw"])
    return ranked.select(*keys, "streams_tw", "streams_lw", "rank_tw", "rank_lw")


def valid_regions(base: DataFrame, allowlist: Sequence[str] | None = REGION_COUNTRIES) -> DataFrame:
    """Base rows a region chart admits.

    The region must be neither NULL nor ''. With an ``allowlist`` (the main feed), a US row needs a
    media-market code starting with a digit, and an allowlisted country's row a region code starting
    with the country code; other countries, Global and Ex-US drop. ``allowlist=None`` (the postcode
    feed) keeps every non-empty region.
    """
    region = F.col("region_dma_code")
    keep = region.isNotNull() & (region != "")
    if allowlist is not None:
        cc = F.col("country_code")
        us = (cc == "US") & region.rlike("^[0-9]")
        own = cc.isin(list(allowlist)) & (F.substring(region, 1, 2) == cc)
        keep = keep & (us | own)
    return base.where(keep)
