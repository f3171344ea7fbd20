"""Velocity base: fourteen days of plays counted by source per market, track and week.

Plays are counted once at the finest market grain; the Global ('XX') and Ex-US ('EX-US') totals are
then re-aggregated from those counts rather than from a second and third scan of the plays. The
catalogue is attached after counting, so the join sees one row per market, track and week.

For a range of report dates the plays are first counted per ingestion day and dealt out by track. Each
task then spreads the days of its tracks over the (at most fourteen) report dates whose window holds
them. Every play is therefore read once however many report dates a backfill covers, and only daily
counts are shuffled, never the many times larger rows of all report dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import (
    MAIN_FEED,
    POSTAL_FEED,
    DateLike,
    Feed,
    as_date,
    region_key,
    week_label,
)
from cadence.operators.catalogue import chart_metadata

MARKET_COLUMNS = ("country_code", "country_name", "region_dma_code", "dma_name")
GLOBAL_MARKET = ("XX", "Global")
EX_US_MARKET = ("EX-US", "Global Ex-U.S.")
#: Plays whose tracks one task spreads over the report dates. Each play makes a few dozen rows at most.
PLAYS_PER_TASK = 100_000


def _main_feed_markets(plays: DataFrame) -> DataFrame:
    """Main feed plays with their market columns, source and URI."""
    return plays.select(
        "partition_date",
        F.col("user_country_code").alias("country_code"),
        F.col("user_country_name").alias("country_name"),
        region_key(F.col("user_dma_number"), F.col("user_region_code")).alias("region_dma_code"),
        F.col("user_dma_name").alias("dma_name"),
        "isrc",
        "stream_source",
        "source_uri",
    )


def _counts(feed: Feed) -> list[Column]:
    uri = F.col("source_uri") if feed.has_uri else None
    return feed.counts(F.col("stream_source"), uri)


def window_days(plays: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Plays of ingestion days ``first``..``last`` inclusive; the filter reaches the scan."""
    return plays.where(F.col("partition_date").between(as_date(first), as_date(last)))


def report_window(plays: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Plays any report date in [start, end) looks at: ingestion days start-13 .. end-1."""
    return window_days(plays, F.date_sub(as_date(start), 13), F.date_sub(as_date(end), 1))


def track_tasks(plays: DataFrame) -> int:
    """How many tasks the tracks of ``plays`` are dealt out to for a range of report dates."""
    return max(plays.sparkSession.sparkContext.defaultParallelism, -(-plays.count() // PLAYS_PER_TASK))


def spread_over_report_dates(daily: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Each daily row once for every report date in [start, end) that looks at it, with the ``week`` it counts for.

    A day P lies in the TW window of report dates P..P+6 and the LW window of P+7..P+13. The day
    filter before the fan-out keeps every generated range non-empty.
    """
    s, e = as_date(start), F.date_sub(as_date(end), 1)
    pd = F.col("partition_date")
    dates = F.sequence(F.greatest(pd, s), F.least(F.date_add(pd, 13), e))
    return (
        daily.where(pd.between(F.date_sub(s, 13), e))
        .select("*", F.explode(dates).alias("report_date"))
        .withColumn("week", F.when(F.datediff("report_date", "partition_date") <= 6, "TW").otherwise("LW"))
    )


def over_report_dates(daily: DataFrame, measures: Sequence[str], start: DateLike, end: DateLike) -> DataFrame:
    """Sums daily market counts per report date and week. Rows dealt out by isrc stay in their tasks."""
    keys = ["report_date", *MARKET_COLUMNS, "isrc", "total", "week"]
    return (spread_over_report_dates(daily, start, end).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
            .select("report_date", *MARKET_COLUMNS, "isrc", "week", *measures))


def weekly_counts(markets: DataFrame, feed: Feed, keys: list[str], report_date: DateLike) -> DataFrame:
    """Source counts per (report_date, keys, isrc, week); ``markets`` is limited to the days the date looks at."""
    d = as_date(report_date)
    labelled = markets.withColumn("week", week_label(F.col("partition_date"), d))
    return (
        labelled.groupBy(*keys, "isrc", "week").agg(*_counts(feed))
        .select(d.alias("report_date"), *keys, "isrc", "week", *feed.measures)
    )


def daily_counts(markets: DataFrame, feed: Feed, keys: list[str]) -> DataFrame:
    """Source counts per (partition_date, keys, isrc)."""
    return markets.groupBy("partition_date", *keys, "isrc").agg(*_counts(feed))


def global_rollups(counts: DataFrame, measures: tuple[str, ...],
                   time: Sequence[str] = ("report_date", "week")) -> DataFrame:
    """'XX'/'Global' totals over all rows and 'EX-US'/'Global Ex-U.S.' over non-NULL, non-US rows.

    Rollup rows have '' region fields. Each counted row is exploded to its one or two totals and
    summed again, which keeps a single pass over the counts. ``time`` are the columns that date a row.
    """
    cc = F.col("country_code")
    ex_us = cc.isNotNull() & (cc != "US")
    targets = F.array(
        F.struct(F.lit(GLOBAL_MARKET[0]).alias("code"), F.lit(GLOBAL_MARKET[1]).alias("name")),
        F.when(ex_us, F.struct(F.lit(EX_US_MARKET[0]).alias("code"), F.lit(EX_US_MARKET[1]).alias("name"))),
    )
    rolled = (
        counts.select(*time, "isrc", *measures, F.explode(targets).alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy(*time, F.col("m.code").alias("country_code"), F.col("m.name").alias("country_name"), "isrc")
        .agg(*[F.sum(m).alias(m) for m in measures])
        .withColumn("region_dma_code", F.lit(""))
        .withColumn("dma_name", F.lit(""))
    )
    return rolled


def with_global_rollups(counts: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """The counted rows followed by their Global and Ex-US totals."""
    return counts.unionByName(global_rollups(counts, measures))


def with_totals(daily: DataFrame) -> DataFrame:
    """Each daily row once for its market and, marked as ``total``, for Global and Ex-US, all in the row's own task."""
    cc = F.col("country_code")

    def market(total: bool, values: Sequence[Column]) -> Column:
        return F.struct(F.lit(total).alias("total"), *[v.cast("string").alias(c) for c, v in zip(MARKET_COLUMNS, values)])

    whole, ex_us = (market(True, [F.lit(v) for v in (*m, "", "")]) for m in (GLOBAL_MARKET, EX_US_MARKET))
    own = market(False, [F.col(c) for c in MARKET_COLUMNS])
    markets = F.when(cc != "US", F.array(own, whole, ex_us)).otherwise(F.array(own, whole))
    return daily.select(F.explode(markets).alias("m"), *[c for c in daily.columns if c not in MARKET_COLUMNS]).select(
        "m.*", *[c for c in daily.columns if c not in MARKET_COLUMNS])


def daily_markets(plays: DataFrame, start: DateLike, end: DateLike, tasks: int | None = None,
                  tracks: DataFrame | None = None) -> DataFrame:
    """Main-feed source counts per day, market and track, for the report dates in [start, end).

    The rows are dealt out by isrc to ``tasks`` tasks; ``tracks``, dealt out alike, names the tracks to keep.
    """
    plays = report_window(plays, start, end)
    counts = daily_counts(_main_feed_markets(plays), MAIN_FEED, list(MARKET_COLUMNS))
    dealt = counts.repartition(tasks or track_tasks(plays), "isrc")
    return dealt if tracks is None else dealt.join(tracks, "isrc", "left_semi")


def market_rollup(plays: DataFrame, report_date: DateLike | None = None, start: DateLike | None = None,
                  end: DateLike | None = None) -> DataFrame:
    """Main-feed weekly source counts per market and track, with Global and Ex-US totals.

    NULL market values and a NULL isrc group together. Columns follow ``MAIN_FEED.count_order``.
    """
    feed = MAIN_FEED
    if report_date is None:
        return over_report_dates(with_totals(daily_markets(plays, start, end)), feed.measures, start, end)
    plays = window_days(plays, F.date_sub(as_date(report_date), 13), as_date(report_date))
    counts = weekly_counts(_main_feed_markets(plays), feed, list(MARKET_COLUMNS), report_date)
    return with_global_rollups(counts, feed.measures).select(
        "report_date", *MARKET_COLUMNS, "isrc", "week", *feed.measures
    )


def attach_catalogue(counts: DataFrame, metadata: DataFrame, feed: Feed) -> DataFrame:
    """Joins counted rows to the catalogue entries on isrc and orders the base columns.

    The inner join drops tracks without an entry; the entries have an artist and a title. A track with several entries or an artist with several names fans out.
    """
    joined = counts.join(metadata, "isrc", "inner")
    return joined.select(
        "report_date", "artist_id", "resource_rollup_id", "track_artist", "track_title",
        *MARKET_COLUMNS, "isrc", "week", *feed.base_measures,
    )


def range_base(daily: DataFrame, metadata: DataFrame, feed: Feed, start: DateLike, end: DateLike) -> DataFrame:
    """The velocity base of every report date in [start, end) from daily market counts."""
    return attach_catalogue(over_report_dates(daily, feed.measures, start, end), metadata, feed)


def velocity_base(plays: DataFrame, resources: DataFrame, artist_names: DataFrame,
                  report_date: DateLike | None = None, start: DateLike | None = None,
                  end: DateLike | None = None) -> DataFrame:
    """Main-feed velocity base for one report date or every date in [start, end)."""
    metadata = chart_metadata(resources, artist_names)
    if report_date is not None:
        return attach_catalogue(market_rollup(plays, report_date), metadata, MAIN_FEED)
    daily, metadata = dealt_markets(plays, metadata, start, end, track_tasks(report_window(plays, start, end)))
    return range_base(with_totals(daily), metadata, MAIN_FEED, start, end)


def dealt_markets(plays: DataFrame, metadata: DataFrame, start: DateLike, end: DateLike, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Daily market counts of the tracks in ``metadata``, and ``metadata``, dealt out alike so that joins move neither.

    The counts are without totals; ``with_totals`` adds them.
    """
    metadata = metadata.repartition(tasks, "isrc")
    return daily_markets(plays, start, end, tasks, metadata.select("isrc")), metadata


def daily_source_counts(plays: DataFrame, feed: Feed = MAIN_FEED) -> DataFrame:
    """Plays by source per (partition_date, isrc, user_country_code) over the whole table."""
    uri = F.col("source_uri") if feed.has_uri else None
    return (
        plays.groupBy("partition_date", "isrc", "user_country_code")
        .agg(*feed.counts(F.col("stream_source"), uri))
    )


def daily_source_counts_postal(plays_postal: DataFrame) -> DataFrame:
    """Postcode-feed plays by source per (partition_date, isrc, country, postcode as stored)."""
    feed = POSTAL_FEED
    return plays_postal.groupBy("partition_date", "isrc", "user_country_code", "user_postal_code").agg(
        *feed.counts(F.col("stream_source"), None)
    )
