"""Upkeep and data-quality operators: load summaries, watermarks, stale days, readiness and audits.

Each returns a small DataFrame (one row per day, table, prefix or market); only the jobs that act on
a day list bring it to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, TimestampLike, as_date, as_timestamp
from cadence.operators.archive import listener_tasks

DAY = "partition_date"
ARCHIVE_EPOCH = "2013-09-01"
DEFAULT_STALE_LIMIT = 1000


def load_summary(df: DataFrame, day: str = DAY, load_column: str = "load_datetime") -> DataFrame:
    """Latest load time and row count per day."""
    return df.groupBy(day).agg(F.max(load_column).alias("max_load_datetime"),
                               F.count(F.lit(1)).alias("record_count"))


def last_update(df: DataFrame, since: DateLike | None = None, load_column: str = "load_datetime",
                day: str = DAY) -> DataFrame:
    """One row: the highest load time (from ingestion day ``since`` on), microseconds kept.

    An empty selection gives the epoch, 1970-01-01 00:00:00 UTC.
    """
    if since is not None:
        df = df.where(F.col(day) >= as_date(since))
    return df.agg(F.coalesce(F.max(load_column), F.timestamp_seconds(F.lit(0))).alias("last_update"))


def backoff_partitions(destination: DataFrame, watermark: TimestampLike, partition_column: str = DAY,
                       load_column: str = "load_datetime") -> DataFrame:
    """Destination partitions holding a row loaded strictly after the watermark."""
    return (
        destination.where(F.col(load_column) > as_timestamp(watermark))
        .select(partition_column).distinct()
    )


def stale_partitions(source: DataFrame, target: DataFrame, since: DateLike = ARCHIVE_EPOCH,
                     limit: int = DEFAULT_STALE_LIMIT, source_day: str = DAY, target_day: str = DAY) -> DataFrame:
    """Source days missing from the target, or loaded at the source strictly after the target's load.

    Newest first, at most ``limit`` days. Row counts are reported but never compared.
    """
    src = (
        source.where(F.col(source_day) >= as_date(since))
        .groupBy(F.col(source_day).alias("partner_load_date"))
        .agg(F.max("load_datetime").alias("created_date"), F.count(F.lit(1)).alias("record_count"))
    )
    tgt = target.groupBy(F.col(target_day).alias("our_load_date")).agg(
        F.max("load_datetime").alias("our_created_date"), F.count(F.lit(1)).alias("our_record_count")
    )
    joined = src.join(tgt, F.col("partner_load_date") == F.col("our_load_date"), "left")
    stale = F.col("our_load_date").isNull() | (F.col("created_date") > F.col("our_created_date"))
    return (
        joined.where(stale)
        .select("partner_load_date", "created_date", "record_count", "our_load_date", "our_created_date",
                "our_record_count")
        .orderBy(F.col("partner_load_date").desc())
        .limit(limit)
    )


def newest_days(df: DataFrame, n: int = DEFAULT_STALE_LIMIT, day: str = DAY) -> DataFrame:
    """The ``n`` latest days with their row counts, newest first."""
    return (
        df.groupBy(day).agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col(day).desc()).limit(n)
    )


def partition_row_counts(df: DataFrame, since: DateLike, day: str = DAY) -> DataFrame:
    """Row count of every day from ``since`` on, in date order."""
    return (
        df.where(F.col(day) >= as_date(since))
        .groupBy(day).agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(day)
    )


def partition_ready(spark: SparkSession, df: DataFrame, first: DateLike, last: DateLike,
                    day: str = DAY) -> DataFrame:
    """One row per calendar day in [first, last]: its row count (0 if none) and whether it arrived."""
    calendar = spark.range(1).select(F.explode(F.sequence(as_date(first), as_date(last))).alias(day))
    counts = df.where(F.col(day).between(as_date(first), as_date(last))).groupBy(day).agg(
        F.count(F.lit(1)).alias("row_count"))
    joined = calendar.join(counts, day, "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    return joined.select(day, rows.alias("row_count"), (rows > 0).alias("ready")).orderBy(day)


DAY_FOLDER = r"^(.*?dt=\d{4}-\d{2}-\d{2}/)"


def delivery_ready(listing: DataFrame, number: int = 20) -> DataFrame:
    """Files per delivery-day folder and whether strictly more than ``number`` have arrived.

    The folder is the path up to and including its ``dt=YYYY-MM-DD/`` segment; every object counts,
    empty files and markers included. Paths without such a segment are ignored.
    """
    prefix = F.regexp_extract(F.col("path"), DAY_FOLDER, 1)
    counted = listing.select(prefix.alias("prefix")).where(F.col("prefix") != "").groupBy("prefix").agg(
        F.count(F.lit(1)).alias("files"))
    return counted.select("prefix", "files", (F.col("files") > number).alias("ready"))


def union_labelled(frames: Mapping[str, DataFrame], day: str = DAY) -> DataFrame:
    """Daily row counts of several tables stacked into one report labelled by ``feed``."""
    out = None
    for label, df in frames.items():
        counts = df.groupBy(day).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("feed"), day, "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def table_row_counts(tables: Mapping[str, DataFrame], report_date: DateLike, day: str = "report_date") -> DataFrame:
    """One row per table: its rows for one report date (0 when none)."""
    out = None
    for name, df in tables.items():
        row = df.where(F.col(day) == as_date(report_date)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def rank_ties(chart: DataFrame, market: Sequence[str] = ("country_code",)) -> DataFrame:
    """(market, rank_lw, streams_lw) combinations shared by more than one chart row."""
    keys = [*market, "rank_lw", "streams_lw"]
    return chart.groupBy(*keys).agg(F.count(F.lit(1)).alias("entries")).where(F.col("entries") > 1)


def compare_tie_profiles(actual: DataFrame, expected: DataFrame, market: Sequence[str] = ("country_code",)) -> DataFrame:
    """Rank-tie profiles of two charts side by side, matched null-safely, with a status per row.

    ``status`` is 'same' when both charts have the tie with the same size, 'different' when the
    sizes differ, and 'actual_only' or 'expected_only' otherwise.
    """
    keys = [*market, "rank_lw", "streams_lw"]
    a = rank_ties(actual, market).withColumnRenamed("entries", "actual_entries").alias("a")
    e = rank_ties(expected, market).withColumnRenamed("entries", "expected_entries").alias("e")
    cond = None
    for k in keys:
        term = F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}"))
        cond = term if cond is None else cond & term
    joined = a.join(e, cond, "full_outer")
    in_a, in_e = F.col("a.actual_entries").isNotNull(), F.col("e.expected_entries").isNotNull()
    status = (
        F.when(in_a & in_e & (F.col("a.actual_entries") == F.col("e.expected_entries")), "same")
        .when(in_a & in_e, "different").when(in_a, "actual_only").otherwise("expected_only")
    )
    return joined.select(
        *[F.when(in_a, F.col(f"a.{k}")).otherwise(F.col(f"e.{k}")).alias(k) for k in keys],
        F.coalesce(F.col("a.actual_entries"), F.lit(0)).alias("actual_entries"),
        F.coalesce(F.col("e.expected_entries"), F.lit(0)).alias("expected_entries"),
        status.alias("status"),
    )


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """A few rows in no particular order."""
    return df.limit(n)


def run_query(spark: SparkSession, text: str, args: Mapping[str, object] | None = None,
              views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Runs a parameterised query; ``:name`` markers bind ``args`` and ``IDENTIFIER(:t)`` a table name.

    ``views`` are registered as temporary views first, under their keys.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))


def without_redeliveries(plays: DataFrame) -> DataFrame:
    """Distinct plays of each ingestion day with ``stream_count``, how often they count, and ``delivered_count``.

    All rows of a day loaded on one UTC date are a delivery. Rows that differ in report and load time alone are
    alike, and count as often as the delivery with most of them holds them: a play repeated within a delivery
    keeps counting, one that only comes again in another doesn't.

    Plays are shuffled once, to tasks that hold a part of one day or two: both counts are taken there, and the
    rows can be stored by day from there.
    """
    columns = [c for c in plays.columns if c not in ("partner_report_datetime", "load_datetime")]
    dealt = (plays.select(*columns, F.expr("unix_micros(load_datetime) div 86400000000").alias("delivery"),
                          F.xxhash64("isrc", "user_id").alias("part"))
             .repartitionByRange(listener_tasks(plays), DAY, "part"))
    per_delivery = dealt.groupBy(*columns, "part", "delivery").agg(F.count("*").alias("n"))
    counts = per_delivery.groupBy(*columns, "part").agg(F.max("n").alias("stream_count"), F.sum("n").alias("delivered_count"))
    return counts.drop("part")
