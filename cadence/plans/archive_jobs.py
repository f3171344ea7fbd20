"""Archive jobs: first dates, one-job backfills, refreshes of listed or stale days, and the age copy.

All days of a request are rebuilt in one Spark job; ``partition_date`` is in every key, so the
result equals one run per day. Writes replace exactly the requested day partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, TimestampLike, as_date
from cadence.operators.archive import (
    ARCHIVE_COLUMNS,
    DAY,
    DEFAULT_HORIZON,
    archive_rows,
    first_stream_dates,
    ingestion_days,
    release_cohort_first_dates,
)
from cadence.operators.upkeep import ARCHIVE_EPOCH, DEFAULT_STALE_LIMIT, stale_partitions
from cadence.sources.storage import FlatTable, PartitionedTable, new_location, schema_of, unique_name
from cadence.sources.tables import InputTables

AGE = "day_since_first_stream"
STORED_COLUMNS = (DAY, *ARCHIVE_COLUMNS)


def days_between(start: DateLike, end: DateLike) -> list[dt.date]:
    """Every day in [start, end)."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return [s + dt.timedelta(days=i) for i in range((e - s).days)]


@dataclass
class ArchiveTables:
    """The archive by ingestion day, its copy by track age, and the first-stream-date table."""

    by_date: PartitionedTable
    by_age: PartitionedTable
    first_dates: FlatTable

    @classmethod
    def create(cls, spark: SparkSession, inputs: InputTables, label: str = "archive") -> ArchiveTables:
        probe = archive_rows(inputs.plays.where(F.lit(False)), first_stream_dates(inputs.track_history),
                             "2000-01-01 00:00:00")
        schema = schema_of(probe, STORED_COLUMNS)
        by_date = unique_name(f"{label}_by_date")
        by_age = unique_name(f"{label}_by_age")
        return cls(
            PartitionedTable(spark, by_date, new_location(spark, by_date), schema, DAY),
            PartitionedTable(spark, by_age, new_location(spark, by_age), schema, AGE),
            FlatTable(spark, new_location(spark, f"{label}_first_dates")),
        )


def replace_first_dates(table: FlatTable, history: DataFrame, products: DataFrame | None = None,
                        since: DateLike | None = None) -> DataFrame:
    """Replaces the first-stream-date table, from all of the history or only the release cohort."""
    dates = first_stream_dates(history) if since is None else release_cohort_first_dates(history, products, since)
    return table.replace(dates)


def _rows(plays: DataFrame, first_dates: DataFrame, load_time: TimestampLike, horizon: int,
          reduced: bool) -> DataFrame:
    """Archive rows; the reduced form skips the per-day distinct count and stores it as NULL."""
    rows = archive_rows(plays, first_dates, load_time, horizon, with_day_listeners=not reduced)
    if reduced:
        rows = rows.withColumn("users_isrc_day", F.lit(None).cast("long"))
    return rows


def archive_backfill(plays: DataFrame, first_dates: DataFrame, table: PartitionedTable, start: DateLike,
                     end: DateLike, load_time: TimestampLike, horizon: int = DEFAULT_HORIZON,
                     reduced: bool = False) -> DataFrame:
    """Rebuilds every ingestion day in [start, end) and replaces those day partitions.

    A requested day that yields no rows is cleared; days outside the range are untouched. Rerunning
    the same range after a stop rewrites each day once, so nothing is lost or duplicated.
    ``reduced`` is the cheaper fallback without the per-day distinct listener count.
    """
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    rows = _rows(ingestion_days(plays, start, e - dt.timedelta(days=1)), first_dates, load_time, horizon, reduced)
    table.overwrite_partitions(rows, days_between(start, end))
    return table.read()


def refresh_partitions(plays: DataFrame, first_dates: DataFrame, table: PartitionedTable,
                       days: Sequence[DateLike], load_time: TimestampLike, horizon: int = DEFAULT_HORIZON,
                       reduced: bool = False) -> DataFrame:
    """Rebuilds only the listed days; an empty list changes nothing."""
    if days:
        rows = _rows(ingestion_days(plays, days=days), first_dates, load_time, horizon, reduced)
        table.overwrite_partitions(rows, days)
    return table.read()


def archive_age_copy(archive: DataFrame, table: PartitionedTable, low: int = 0, high: int = DEFAULT_HORIZON) -> DataFrame:
    """Replaces the age-partitioned copy with the archive rows of ages ``low``..``high``.

    One scan of the archive; the partitioned write rebalances rows by age, so adaptive execution
    splits large ages and each age lands in few files.
    """
    rows = archive.where(F.col(AGE).between(low, high))
    table.replace_all(rows)
    return table.read()


def stale_days(plays: DataFrame, archive: DataFrame, since: DateLike = ARCHIVE_EPOCH,
               limit: int = DEFAULT_STALE_LIMIT) -> list[dt.date]:
    """The stale day list (at most ``limit`` days), brought to the driver to drive a refresh."""
    return [r[0] for r in stale_partitions(plays, archive, since, limit).select("partner_load_date").collect()]


def daily_archive_refresh(inputs: InputTables, tables: ArchiveTables, load_time: TimestampLike,
                          horizon: int = DEFAULT_HORIZON, low: int = 0, high: int = DEFAULT_HORIZON) -> DataFrame:
    """Replaces first dates, rebuilds the stale days only, then re-lays out the copy by age."""
    first = replace_first_dates(tables.first_dates, inputs.track_history)
    days = stale_days(inputs.plays, tables.by_date.read())
    archive = refresh_partitions(inputs.plays, first, tables.by_date, days, load_time, horizon)
    archive_age_copy(tables.by_date.read(), tables.by_age, low, high)
    return archive


def archive_full_build(inputs: InputTables, tables: ArchiveTables, today: DateLike, load_time: TimestampLike,
                       since: DateLike = "2015-09-01", start: DateLike = ARCHIVE_EPOCH,
                       horizon: int = DEFAULT_HORIZON, low: int = 0, high: int = DEFAULT_HORIZON) -> DataFrame:
    """Cohort first dates, the archive of every day in [start, today), then the copy by age."""
    first = replace_first_dates(tables.first_dates, inputs.track_history, inputs.track_products, since)
    archive = archive_backfill(inputs.plays, first, tables.by_date, start, today, load_time, horizon)
    archive_age_copy(archive, tables.by_age, low, high)
    return archive
