"""Runnable archive and upkeep queries over a folder of input tables, one function per report.

Each function takes the Spark session and the folder holding the input tables, plus the report's
own parameters. Jobs that store results write fresh tables under the session's shared work folder
and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, TimestampLike
from cadence.operators import archive as ops
from cadence.operators import upkeep
from cadence.plans import archive_jobs as jobs
from cadence.plans import velocity_jobs
from cadence.functions.columns import MAIN_FEED
from cadence.sources import storage
from cadence.sources.tables import InputTables
from cadence.sources.tables import scan_partitions as _scan_partitions

ARCHIVE_DAY = "2024-04-15"
LOAD_TIME = "2024-05-01 00:00:00Z"
BACKFILL_START = "2013-09-01"
BACKFILL_END = "2024-04-30"
REPORT_DATE = "2024-04-28"


def _one_day(rows: DataFrame) -> DataFrame:
    return rows.drop(ops.DAY)


def archive_daily(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY,
                  load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """First-year archive of one ingestion day with exact distinct listeners."""
    t = InputTables(spark, root)
    return _one_day(ops.archive_rows(ops.ingestion_days(t.plays, day), ops.first_stream_dates(t.track_history),
                                     load_time))


def archive_daily_reduced(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY,
                          load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """The fallback archive of one day, without the per-day distinct listener count."""
    t = InputTables(spark, root)
    return _one_day(ops.archive_rows(ops.ingestion_days(t.plays, day), ops.first_stream_dates(t.track_history),
                                     load_time, with_day_listeners=False))


def approx_archive_listeners(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY,
                             load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """The archive of one day with estimated distinct listener counts."""
    t = InputTables(spark, root)
    return _one_day(ops.approx_archive_rows(ops.ingestion_days(t.plays, day),
                                            ops.first_stream_dates(t.track_history), load_time))


def archive_daily_basic(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY,
                        load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """Earlier eleven-column archive of one day with the raw source."""
    t = InputTables(spark, root)
    return _one_day(ops.archive_rows_basic(ops.ingestion_days(t.plays, day),
                                           ops.first_stream_dates(t.track_history), load_time))


def archive_daily_catalog(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY,
                          load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """Archive of one day keyed also by catalogue entry."""
    from cadence.operators.catalogue import distinct_entries

    t = InputTables(spark, root)
    return _one_day(ops.archive_rows_catalog(ops.ingestion_days(t.plays, day),
                                             ops.first_stream_dates(t.track_history),
                                             distinct_entries(t.track_resources), load_time))


def distinct_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct listeners at three grains over every ingestion day."""
    return ops.distinct_listeners(InputTables(spark, root).plays)


def windowed_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays and engagement per day, track, play date, country and split source."""
    return ops.windowed_play_counts(InputTables(spark, root).plays)


def approx_daily_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per day, track and play date."""
    return ops.approx_daily_listeners(InputTables(spark, root).plays)


def first_stream_date_table(spark: SparkSession, root: str) -> DataFrame:
    """Replaces a first-stream-date table with the earliest play date of every track."""
    t = InputTables(spark, root)
    table = storage.FlatTable(spark, storage.new_location(spark, "first_stream_date"))
    return jobs.replace_first_dates(table, t.track_history)


def release_cohort_first_dates(spark: SparkSession, root: str, since: DateLike = "2015-09-01") -> DataFrame:
    """Replaces a first-stream-date table with the first dates of the release cohort."""
    t = InputTables(spark, root)
    table = storage.FlatTable(spark, storage.new_location(spark, "first_stream_date"))
    return jobs.replace_first_dates(table, t.track_history, t.track_products, since)


def age_slice(spark: SparkSession, root: str, age: int = 30, load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """Archive rows of one track age, over every ingestion day."""
    t = InputTables(spark, root)
    rows = ops.archive_rows(t.plays, ops.first_stream_dates(t.track_history), load_time)
    return ops.age_slice(rows, age)


def archive_backfill(spark: SparkSession, root: str, start: DateLike = BACKFILL_START,
                     end: DateLike = BACKFILL_END, load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """Archive of every ingestion day in [start, end), stored one partition per day."""
    t = InputTables(spark, root)
    tables = jobs.ArchiveTables.create(spark, t)
    return jobs.archive_backfill(t.plays, ops.first_stream_dates(t.track_history), tables.by_date, start, end,
                                 load_time)


def archive_full_build(spark: SparkSession, root: str, today: DateLike = BACKFILL_END,
                       load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """Cohort first dates, the archive since 2013-09-01, and the copy by age; returns the archive."""
    t = InputTables(spark, root)
    return jobs.archive_full_build(t, jobs.ArchiveTables.create(spark, t), today, load_time)


def archive_age_copy(spark: SparkSession, root: str, low: int = 0, high: int = 365,
                     load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """The archive of every ingestion day copied into one partition per age, low to high."""
    t = InputTables(spark, root)
    tables = jobs.ArchiveTables.create(spark, t)
    tables.by_date.replace_all(ops.archive_rows(t.plays, ops.first_stream_dates(t.track_history), load_time))
    return jobs.archive_age_copy(tables.by_date.read(), tables.by_age, low, high)


def archive_ndjson_export(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY,
                          load_time: TimestampLike = LOAD_TIME) -> DataFrame:
    """Exports one archive day as NDJSON and reads the export back."""
    rows = archive_daily(spark, root, day, load_time)
    location = storage.new_location(spark, "archive_export")
    storage.export_ndjson(rows, location)
    return storage.read_ndjson(spark, location, storage.schema_of(rows))


def scan_partitions(spark: SparkSession, root: str, first: DateLike = "2024-04-01",
                    last: DateLike | None = "2024-04-07") -> DataFrame:
    """Main-feed rows of an inclusive range of ingestion days."""
    return _scan_partitions(InputTables(spark, root).plays, first, last)


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Latest load time and row count of every ingestion day."""
    return upkeep.load_summary(InputTables(spark, root).plays)


def last_update(spark: SparkSession, root: str, since: DateLike | None = None) -> DataFrame:
    """The main feed's load watermark."""
    return upkeep.last_update(InputTables(spark, root).plays, since)


def newest_days(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The latest ingestion days with their row counts."""
    return upkeep.newest_days(InputTables(spark, root).plays, n)


def partition_row_counts(spark: SparkSession, root: str, since: DateLike = "2024-03-01") -> DataFrame:
    """Row count of every ingestion day from ``since`` on."""
    return upkeep.partition_row_counts(InputTables(spark, root).plays, since)


def partition_ready(spark: SparkSession, root: str, first: DateLike = "2024-02-25",
                    last: DateLike = "2024-05-05") -> DataFrame:
    """Whether each expected ingestion day has arrived."""
    return upkeep.partition_ready(spark, InputTables(spark, root).plays, first, last)


def delivery_ready(spark: SparkSession, root: str, number: int = 20) -> DataFrame:
    """Whether enough files have been delivered for each feed day folder."""
    return upkeep.delivery_ready(InputTables(spark, root).delivered_files, number)


def file_manifest(spark: SparkSession, root: str, prefix: str = "landing/main/",
                  updated_after: TimestampLike | None = "2024-04-01 00:00:00Z") -> DataFrame:
    """Delivered files under a prefix, optionally only those updated after a time."""
    return storage.file_manifest(InputTables(spark, root).delivered_files, prefix, updated_after)


def union_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Daily row counts of both play feeds in one labelled report."""
    t = InputTables(spark, root)
    return upkeep.union_labelled({"main": t.plays, "postal": t.plays_postal})


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A few main-feed rows."""
    return upkeep.preview_rows(InputTables(spark, root).plays, n)


def write_shard(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY) -> DataFrame:
    """Writes one ingestion day to its date-suffixed table and reads the shard back."""
    plays = InputTables(spark, root).plays
    rows = plays.where(F.col(ops.DAY) == F.to_date(F.lit(str(day))))
    location = storage.write_shard(rows, storage.new_location(spark, "plays"), day)
    return spark.read.parquet(location)


# Plays per country and source on one day, from a table named by parameter.
DAILY_COUNTRY_SOURCES_SQL = """
SELECT user_country_code, stream_source, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM IDENTIFIER(:table)
WHERE partition_date = :day
GROUP BY user_country_code, stream_source
"""


def run_query(spark: SparkSession, root: str, day: DateLike = ARCHIVE_DAY) -> DataFrame:
    """Runs parameterised query text over the main feed."""
    import datetime as dt

    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return upkeep.run_query(spark, DAILY_COUNTRY_SOURCES_SQL, {"table": "plays", "day": d},
                            {"plays": InputTables(spark, root).plays})


def table_row_counts(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Runs the daily chart job for D, then counts the rows each stored table holds for D."""
    inputs = InputTables(spark, root)
    tables = velocity_jobs.ChartTables.create(spark, inputs, MAIN_FEED)
    velocity_jobs.daily_velocity_charts(spark, inputs, tables, report_date, MAIN_FEED)
    return upkeep.table_row_counts(
        {"velocity_base": tables.base.read(), "trending_regions": tables.regions.read(),
         "trending_countries": tables.countries.read()}, report_date)


def rank_ties(spark: SparkSession, root: str, report_date: DateLike = REPORT_DATE) -> DataFrame:
    """Last-week rank and play pairs shared by several entries of a country chart."""
    inputs = InputTables(spark, root)
    base = velocity_jobs.build_base(inputs, MAIN_FEED, report_date=report_date)
    return upkeep.rank_ties(velocity_jobs.country_chart(base, MAIN_FEED))
