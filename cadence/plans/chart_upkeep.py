"""Daily upkeep of a feed's charts: load what has newly arrived and rebuild the report dates that it touches."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructType

from cadence.functions.columns import POSTAL_FEED, DateLike, Feed
from cadence.operators.upkeep import DAY, load_summary
from cadence.plans.velocity_jobs import ChartTables, refresh_velocity_charts, report_dates
from cadence.sources.storage import PartitionedTable, new_location, schema_of, unique_name
from cadence.sources.tables import InputTables

#: Days that a report date looks back on, itself included.
DAYS_SEEN = 14
#: A run notes what it is about to do and, at the end, that it has done it. ``watermark`` is the latest load time
#: before it in microseconds, NULL before the first load.
RUNS = (StructType().add("finished", BooleanType()).add("watermark", LongType()).add("report_date", DateType())
        .add("run", LongType()))


@dataclass
class UpkeepTables:
    """What the upkeep keeps: its copy of the feed, the charts, load time and rows of each day, and its runs."""

    feed: PartitionedTable
    charts: ChartTables
    loads: PartitionedTable
    runs: PartitionedTable

    @classmethod
    def create(cls, spark: SparkSession, inputs: InputTables, source: DataFrame, feed: Feed = POSTAL_FEED) -> UpkeepTables:
        """Fresh tables under the work root for a feed with the columns of ``source``."""

        def table(label: str, schema: StructType, column: str) -> PartitionedTable:
            name = unique_name(f"{feed.name}_{label}")
            return PartitionedTable(spark, name, new_location(spark, name), schema, column)

        return cls(table("feed", schema_of(source), DAY), ChartTables.create(spark, inputs, feed),
                   table("loads", schema_of(load_summary(source)), DAY), table("runs", RUNS, "run"))


def _note(tables: UpkeepTables, run: int, finished: bool, watermark: int | None, dates: list[dt.date]) -> None:
    rows = [(finished, watermark, d, run) for d in dates or [None]]
    tables.runs.append(tables.runs.spark.createDataFrame(rows, RUNS))


def _newer(rows: DataFrame, watermark: int | None) -> DataFrame:
    return rows if watermark is None else rows.where(F.col("load_datetime") > F.timestamp_micros(F.lit(watermark)))


def _load(tables: UpkeepTables, new: DataFrame, days: list[dt.date], watermark: int | None, again: bool) -> None:
    """Appends the new rows, without those that a stopped run has already brought in."""
    changed = tables.feed.read().where(F.col(DAY).isin(days))
    if again:
        new = new.select(changed.columns).exceptAll(_newer(changed, watermark))
    tables.feed.append(new)
    tables.loads.overwrite_partitions(load_summary(tables.feed.read().where(F.col(DAY).isin(days))))


def charts_upkeep(source: DataFrame, inputs: InputTables, tables: UpkeepTables, first: DateLike, last: DateLike,
                  feed: Feed = POSTAL_FEED) -> DataFrame:
    """Brings the stored feed and charts up to date with ``source``; returns the country charts.

    Rows loaded later than any before are appended, repeated rows included. Of the report dates from ``first``
    to ``last``, those not stored yet and those that look back on a day with new rows are rebuilt, base and
    charts; the others aren't touched. With nothing new, nothing is written. A run that was stopped is taken up
    by the next one, which gives the same tables.
    """
    run = (tables.runs.read().groupBy("run").agg(F.max("finished").alias("finished"), F.min("watermark").alias("watermark"),
                                                 F.collect_set("report_date").alias("dates")).orderBy(F.desc("run")).first())
    again = run is not None and not run["finished"]
    if again:
        number, watermark, left = run["run"], run["watermark"], set(run["dates"])
    else:
        number, left = run["run"] + 1 if run else 0, set()
        watermark = tables.loads.read().agg(F.max(F.unix_micros("max_load_datetime"))).first()[0]
    new = _newer(source, watermark)
    days = sorted(r[0] for r in new.select(DAY).distinct().collect())
    last = dt.date.fromisoformat(last) if isinstance(last, str) else last
    kept = set(tables.charts.base.partitions())
    stale = sorted(left | {d for d in report_dates(first, last + dt.timedelta(days=1))
                           if d not in kept or any(0 <= (d - day).days < DAYS_SEEN for day in days)})
    if again or days or stale:
        _note(tables, number, False, watermark, stale)
        if days:
            _load(tables, new, days, watermark, again)
        plays = {"plays_postal" if feed is POSTAL_FEED else "plays": tables.feed.read()}
        names = ("postcode_regions", "zip_dma", "track_resources", "artist_names")
        refresh_velocity_charts(SimpleNamespace(**plays, **{n: getattr(inputs, n) for n in names}), tables.charts, stale, feed)
        _note(tables, number, True, watermark, [])
    return tables.charts.countries.read()
