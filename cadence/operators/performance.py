"""How artists, new releases and chart careers do, and how the two feeds compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, as_date
from cadence.operators.archive import first_stream_dates
from cadence.operators.catalogue import chart_metadata
from cadence.operators.charts import COUNTRY_MARKET, DEFAULT_RANK_CAP, DEFAULT_TOP_K, score_entries
from cadence.operators.ranking import attach_to_entries, ranked_pairs
from cadence.operators.velocity import EX_US_MARKET, GLOBAL_MARKET, market_rollup, window_days


def artist_entries(plays: DataFrame, resources: DataFrame, artist_names: DataFrame, report_date: DateLike) -> DataFrame:
    """This-week and last-week plays of every artist in every country, Global and Ex-US.

    A play counts once for each artist of its track, however many catalogue entries or names there are.
    Artists without a name, and entries without a title, are left out, as in the track charts.
    """
    shown = chart_metadata(resources, artist_names)
    tracks = shown.groupBy("isrc", "artist_id").agg(F.min("track_artist").alias("track_artist"))
    weekly = market_rollup(plays, report_date).groupBy(*COUNTRY_MARKET, "isrc").agg(
        F.min("country_name").alias("country_name"),
        F.sum(F.when(F.col("week") == "TW", F.col("streams"))).alias("streams_tw"),
        F.sum(F.when(F.col("week") == "LW", F.col("streams"))).alias("streams_lw"),
    )
    return weekly.join(tracks, "isrc").groupBy(*COUNTRY_MARKET, "artist_id").agg(
        F.min("country_name").alias("country_name"), F.min("track_artist").alias("track_artist"),
        F.sum("streams_tw").alias("streams_tw"), F.sum("streams_lw").alias("streams_lw"))


def artist_velocity(entries: DataFrame, rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Ranks and velocity score of every artist among the artists of its market."""
    has_lw = F.col("streams_lw").isNotNull()
    return score_entries(entries, COUNTRY_MARKET, rank_cap).select(
        "report_date", "country_code", "country_name", "artist_id", "track_artist", "streams_tw", "streams_lw",
        (F.col("streams_tw") - F.col("streams_lw")).alias("streams_change"), "rank_tw",
        F.when(has_lw, F.col("rank_lw")).alias("rank_lw"),
        F.when(has_lw, F.col("rank_lw") - F.col("rank_tw")).alias("rank_change"), "rank_adj_score")


def charted_pairs(entries: DataFrame, top_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Ranks of the play pairs with plays this week that rank within ``top_k`` on the country charts."""
    shown = (F.col("rank_tw") <= top_k) & F.col("streams_tw").isNotNull()
    return ranked_pairs(entries, COUNTRY_MARKET).where(shown)


def chart_history(entries: DataFrame, ranks: DataFrame) -> DataFrame:
    """Chart career of every track per market over the report dates of the country charts' ``entries``.

    A track is charted on a date if one of its entries is among ``ranks``, as ``charted_pairs`` gives them.
    """
    track = ["country_code", "isrc"]
    charted = attach_to_entries(entries, ranks, COUNTRY_MARKET, ["rank_tw"])
    days = charted.groupBy(*track, "report_date").agg(
        F.min("rank_tw").alias("rank"), F.min(F.struct("track_title", "track_artist")).alias("shown"))
    # Within a run of consecutive dates, the date less its position is the same.
    position = F.row_number().over(Window.partitionBy(*track).orderBy("report_date"))
    runs = days.withColumn("run", F.date_sub("report_date", position)).groupBy(*track, "run").agg(
        F.count(F.lit(1)).alias("days"), F.min("report_date").alias("first"), F.max("report_date").alias("last"),
        F.min(F.struct("rank", "report_date")).alias("peak"), F.min("shown").alias("shown"))
    careers = runs.groupBy(*track).agg(
        F.min("shown").alias("shown"), F.min("first").alias("first_charted"), F.max("last").alias("last_charted"),
        F.sum("days").alias("days_charted"), F.max("days").alias("longest_run"), F.min("peak").alias("peak"))
    return careers.select(*track, "shown.track_title", "shown.track_artist", "first_charted", "last_charted",
                          "days_charted", "longest_run", F.col("peak.rank").alias("peak_rank"),
                          F.col("peak.report_date").alias("peak_date"))


def release_performance(plays: DataFrame, history: DataFrame, since: DateLike) -> DataFrame:
    """Plays, listeners and returning listeners of new tracks in their first 7 and 28 days.

    A track is new if its first day in ``history`` is ``since`` or later. A returning listener played it
    on two days or more. Figures of a window that the feed doesn't cover to its end yet are NULL.
    """
    released = first_stream_dates(history).where(F.col("first_stream_date") >= as_date(since))
    age = F.datediff("stream_date", "first_stream_date")
    early = (plays.where(F.col("stream_date") >= as_date(since)).select("isrc", "user_id", "stream_date")
             .join(released, "isrc").withColumn("age", age).where(F.col("age").between(0, 27)))
    # One bit per day of age holds a listener's days, so one shuffle counts plays and days alike.
    listeners = early.groupBy("isrc", "user_id").agg(
        F.count_if(F.col("age") < 7).alias("streams_7"), F.count(F.lit(1)).alias("streams_28"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("age"))).alias("days"))
    known, first_week = F.col("user_id").isNotNull(), F.bit_count(F.col("days").bitwiseAND(127))
    counts = listeners.groupBy("isrc").agg(
        F.sum("streams_7").alias("streams_7"),
        F.count_if(known & (first_week > 0)).alias("listeners_7"),
        F.count_if(known & (first_week > 1)).alias("returning_listeners_7"),
        F.sum("streams_28").alias("streams_28"),
        F.count_if(known).alias("listeners_28"),
        F.count_if(known & (F.bit_count("days") > 1)).alias("returning_listeners_28"))
    newest = plays.agg(F.max("partition_date")).scalar()

    def figure(name: str, days: int) -> Column:
        over = F.date_add("first_stream_date", days - 1) <= newest
        return F.when(over, F.coalesce(F.col(name), F.lit(0))).alias(name)

    figures = [figure(f"{name}_{n}", n) for n in (7, 28) for name in ("streams", "listeners", "returning_listeners")]
    return released.join(counts, "isrc", "left").select("isrc", "first_stream_date", *figures)


def _market_plays(plays: DataFrame, report_date: DateLike, column: str) -> DataFrame:
    """A week's plays per market and track, with totals for the world and the world without the US."""
    week = window_days(plays, F.date_sub(as_date(report_date), 6), as_date(report_date))
    code = F.col("user_country_code")
    counts = week.where(F.col("isrc").isNotNull()).groupBy(code, "isrc").agg(F.count(F.lit(1)).alias(column))
    markets = F.when(code != "US", F.array(code, F.lit(GLOBAL_MARKET[0]), F.lit(EX_US_MARKET[0]))).otherwise(
        F.array(code, F.lit(GLOBAL_MARKET[0])))
    return (counts.select(F.explode(markets).alias("country_code"), "isrc", column)
            .groupBy("country_code", "isrc").agg(F.sum(column).alias(column)))


def feed_entries(plays: DataFrame, plays_postal: DataFrame, report_date: DateLike) -> DataFrame:
    """A week's plays of every market and track on the main (``_tw``) and the postcode feed (``_lw``)."""
    main = _market_plays(plays, report_date, "streams_tw").withColumn("streams_lw", F.lit(None).cast("long"))
    postal = _market_plays(plays_postal, report_date, "streams_lw").withColumn("streams_tw", F.lit(None).cast("long"))
    return main.unionByName(postal).groupBy("country_code", "isrc").agg(
        F.sum("streams_tw").alias("streams_tw"), F.sum("streams_lw").alias("streams_lw"))


def feed_comparison(entries: DataFrame, report_date: DateLike) -> DataFrame:
    """Plays, rank and market share of every track on both feeds; a positive gap favours the main feed.

    Ranks and totals are taken over a market's distinct pairs of play counts, like those of two weeks.
    """
    market = Window.partitionBy("country_code")
    pairs = ranked_pairs(entries, ["country_code"])
    for week in ("tw", "lw"):
        streams = F.col(f"streams_{week}")
        pairs = pairs.withColumn(f"share_{week}", streams / F.sum(streams * F.col("_n")).over(market))
        pairs = pairs.withColumn(f"rank_{week}", F.when(streams.isNotNull(), F.col(f"rank_{week}")))
        pairs = pairs.withColumn(f"share_{week}", F.when(F.sum(streams).over(market) > 0,
                                                         F.coalesce(f"share_{week}", F.lit(0.0))))
    joined = attach_to_entries(entries, pairs, ["country_code"], ["rank_tw", "rank_lw", "share_tw", "share_lw"])
    return joined.select(
        as_date(report_date).alias("report_date"), "country_code", "isrc",
        F.coalesce("streams_tw", F.lit(0)).alias("streams_main"), F.coalesce("streams_lw", F.lit(0)).alias("streams_postal"),
        F.col("rank_tw").alias("rank_main"), F.col("rank_lw").alias("rank_postal"),
        (F.col("rank_lw") - F.col("rank_tw")).alias("rank_gap"),
        F.col("share_tw").alias("share_main"), F.col("share_lw").alias("share_postal"))
