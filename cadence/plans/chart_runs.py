"""Runnable velocity queries over a folder of input tables, one function per report.

Each function takes the Spark session and the folder holding the input tables, plus the report's
own parameters, and returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import MAIN_FEED, POSTAL_FEED, DateLike
from cadence.operators import charts, performance, velocity
from cadence.operators.catalogue import catalogue_entries as _catalogue_entries
from cadence.operators.charts import DEFAULT_RANK_CAP, DEFAULT_TOP_K
from cadence.operators.postal import postal_geography as _postal_geography
from cadence.operators.ranking import least_plays
from cadence.plans import velocity_jobs as jobs
from cadence.sources import storage
from cadence.sources.tables import InputTables

REPORT_DATE = "2024-04-28"
BACKFILL_START = "2024-03-14"
BACKFILL_END = "2024-04-30"


def velocity_base(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Main-feed velocity base for one report date."""
    return jobs.build_base(InputTables(spark, root), MAIN_FEED, report_date=report_date)


def velocity_base_postal(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Postcode-feed velocity base for one report date."""
    return jobs.build_base(InputTables(spark, root), POSTAL_FEED, report_date=report_date)


def market_rollup(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Weekly source counts per market and track with Global and Ex-US totals, no catalogue."""
    return velocity.market_rollup(InputTables(spark, root).plays, report_date)


def trending_countries(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE,
                       top_k: int = DEFAULT_TOP_K, rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Country, Global and Ex-US chart of the main feed."""
    base = jobs.build_base(InputTables(spark, root), MAIN_FEED, report_date=report_date)
    entries = jobs.stored_entries(base, MAIN_FEED, regions=False)
    return charts.chart_of_entries(entries, MAIN_FEED, False, top_k, rank_cap)


def trending_regions(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE,
                     top_k: int = DEFAULT_TOP_K, rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Region and media-market chart of the main feed."""
    base = jobs.build_base(InputTables(spark, root), MAIN_FEED, report_date=report_date)
    entries = jobs.stored_entries(base, MAIN_FEED, regions=True)
    return charts.chart_of_entries(entries, MAIN_FEED, True, top_k, rank_cap)


def trending_countries_postal(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE,
                              top_k: int = DEFAULT_TOP_K, rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Country, Global and Ex-US chart of the postcode feed."""
    base = jobs.build_base(InputTables(spark, root), POSTAL_FEED, report_date=report_date)
    entries = jobs.stored_entries(base, POSTAL_FEED, regions=False)
    return charts.chart_of_entries(entries, POSTAL_FEED, False, top_k, rank_cap)


def trending_regions_postal(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE,
                            top_k: int = DEFAULT_TOP_K, rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Region and media-market chart of the postcode feed, every country kept."""
    base = jobs.build_base(InputTables(spark, root), POSTAL_FEED, report_date=report_date)
    entries = jobs.stored_entries(base, POSTAL_FEED, regions=True)
    return charts.chart_of_entries(entries, POSTAL_FEED, True, top_k, rank_cap)


def velocity_score(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE,
                   rank_cap: int = DEFAULT_RANK_CAP) -> DataFrame:
    """Score of every country-level entry before the top-k cut."""
    base = jobs.build_base(InputTables(spark, root), MAIN_FEED, report_date=report_date)
    return charts.velocity_scores(base, rank_cap)


def market_rank(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Both weeks' ranks of every country-level entry."""
    base = jobs.build_base(InputTables(spark, root), MAIN_FEED, report_date=report_date)
    return charts.market_ranks(base)


def valid_regions(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Base rows the main-feed region chart admits."""
    base = jobs.build_base(InputTables(spark, root), MAIN_FEED, report_date=report_date)
    return charts.valid_regions(base)


def daily_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily main-feed plays by source per track and country."""
    return velocity.daily_source_counts(InputTables(spark, root).plays)


def daily_source_counts_postal(spark: SparkSession, root: str) -> DataFrame:
    """Daily postcode-feed plays by source per track, country and postcode."""
    return velocity.daily_source_counts_postal(InputTables(spark, root).plays_postal)


def catalogue_entries(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated catalogue entries with artist display names."""
    t = InputTables(spark, root)
    return _catalogue_entries(t.track_resources, t.artist_names)


def postal_geography(spark: SparkSession, root: str) -> DataFrame:
    """Daily postcode-feed plays placed in regions and media markets."""
    t = InputTables(spark, root)
    return _postal_geography(t.plays_postal, t.postcode_regions, t.zip_dma)


def daily_velocity_charts(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Daily main-feed job into fresh tables; returns the stored country chart for D."""
    inputs = InputTables(spark, root)
    tables = jobs.ChartTables.create(spark, inputs, MAIN_FEED)
    return jobs.daily_velocity_charts(spark, inputs, tables, report_date, MAIN_FEED).countries


def daily_velocity_charts_postal(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Daily postcode-feed job into fresh tables; returns the stored country chart for D."""
    inputs = InputTables(spark, root)
    tables = jobs.ChartTables.create(spark, inputs, POSTAL_FEED)
    return jobs.daily_velocity_charts(spark, inputs, tables, report_date, POSTAL_FEED).countries


def velocity_base_backfill(spark: SparkSession, root: str, start: DateLike = BACKFILL_START,
                           end: DateLike = BACKFILL_END) -> DataFrame:
    """Main-feed base for every report date in [start, end), stored in a fresh table."""
    inputs = InputTables(spark, root)
    table = jobs.base_table(spark, inputs, MAIN_FEED, "velocity_base")
    return jobs.base_backfill(inputs, table, start, end, MAIN_FEED)


def trending_countries_backfill(spark: SparkSession, root: str, start: DateLike = BACKFILL_START,
                                end: DateLike = BACKFILL_END) -> DataFrame:
    """Country charts for every report date in [start, end), stored in a fresh table."""
    inputs = InputTables(spark, root)
    table = jobs.chart_table(spark, inputs, MAIN_FEED, False, "trending_countries")
    return jobs.chart_backfill(inputs, table, start, end, MAIN_FEED, regions=False)


def trending_regions_backfill(spark: SparkSession, root: str, start: DateLike = BACKFILL_START,
                              end: DateLike = BACKFILL_END) -> DataFrame:
    """Region charts for every report date in [start, end), stored in a fresh table."""
    inputs = InputTables(spark, root)
    table = jobs.chart_table(spark, inputs, MAIN_FEED, True, "trending_regions")
    return jobs.chart_backfill(inputs, table, start, end, MAIN_FEED, regions=True)


def velocity_charts_backfill_postal(spark: SparkSession, root: str, start: DateLike = BACKFILL_START,
                                    end: DateLike = BACKFILL_END) -> DataFrame:
    """Postcode-feed base and both charts for every report date in [start, end); returns the country charts."""
    inputs = InputTables(spark, root)
    tables = jobs.ChartTables.create(spark, inputs, POSTAL_FEED)
    return jobs.refresh_velocity_charts(inputs, tables, jobs.report_dates(start, end), POSTAL_FEED)


def chart_ndjson_export(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Stores the country chart of D, exports that partition as NDJSON and reads the export back."""
    inputs = InputTables(spark, root)
    table = jobs.chart_table(spark, inputs, MAIN_FEED, False, "trending_countries")
    day = dt.date.fromisoformat(str(report_date))
    stored = jobs.chart_backfill(inputs, table, day, day + dt.timedelta(days=1)).where(F.col("report_date") == day)
    location = storage.new_location(spark, "chart_export")
    storage.export_ndjson(stored, location)
    return storage.read_ndjson(spark, location, table.schema)


def artist_velocity(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Weekly plays, ranks and velocity score of every artist per country, Global and Ex-US."""
    t = InputTables(spark, root)
    entries = performance.artist_entries(t.plays, t.track_resources, t.artist_names, report_date)
    return performance.artist_velocity(storage.stored(entries, "artist_entries"))


def chart_history(spark: SparkSession, root: str, start: DateLike = BACKFILL_START,
                  end: DateLike = BACKFILL_END) -> DataFrame:
    """First and last day, days charted, longest run and peak of every track on the country charts."""
    build = jobs.RangeBuild.of(InputTables(spark, root), MAIN_FEED, jobs.report_dates(start, end)).kept()
    ranks = storage.stored(performance.charted_pairs(build.entries(regions=False)), "chart_ranks")
    least = storage.stored(least_plays(ranks, charts.COUNTRY_MARKET), "chart_limits")
    return performance.chart_history(build.entries(regions=False, least=least), ranks)


def release_performance(spark: SparkSession, root: str, since: DateLike = "2024-03-01") -> DataFrame:
    """Plays, listeners and returning listeners of new tracks in their first week and first four weeks."""
    t = InputTables(spark, root)
    return performance.release_performance(t.plays, t.track_history, since)


def feed_comparison(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Each track's weekly plays, rank and market share on the main and the postcode feed."""
    t = InputTables(spark, root)
    entries = performance.feed_entries(t.plays, t.plays_postal, report_date)
    return performance.feed_comparison(storage.stored(entries, "feed_entries"), report_date)
