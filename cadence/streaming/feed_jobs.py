"""Structured Streaming jobs over feed files arriving in a landing folder.

Each job reads the landing folder as a file stream and handles every micro-batch in
``foreachBatch``. Progress lives in the stream's checkpoint, so a restarted job resumes after the
last committed batch, and every batch's writes are idempotent: a batch replayed after a failure
replaces exactly what its first attempt wrote.

The archive and chart jobs keep a mirror of the rows seen so far, partitioned by ingestion day and by
the batch that brought the rows. A batch writes only its own rows (replacing those that an earlier
attempt of it left) and rebuilds its results from the days it touches, read whole from the mirror. The
running counts job instead keeps per-key counts in Spark's state store and upserts the updated keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cadence.functions.columns import MAIN_FEED
from cadence.operators.archive import DAY, archive_rows
from cadence.operators.charts import DEFAULT_RANK_CAP, DEFAULT_TOP_K
from cadence.plans.velocity_jobs import refresh_charts
from cadence.sources.storage import PartitionedTable, new_location, unique_name, work_root

BATCH = "batch_id"


def read_feed_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """The landing folder's Parquet files as a stream, oldest first, ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def mirror_table(spark: SparkSession, schema: StructType, label: str = "feed_mirror") -> PartitionedTable:
    """A table of the rows seen so far, partitioned by day, with a part for each batch that brought rows of the day."""
    fields = list(schema.fields) + [StructField(BATCH, LongType(), True)]
    name = unique_name(label)
    return PartitionedTable(spark, name, new_location(spark, name), StructType(fields), DAY, BATCH)


def _touched_days(batch: DataFrame) -> list[dt.date]:
    # One value per ingestion day in the batch: small whatever the batch size.
    return [r[0] for r in batch.select(DAY).distinct().collect() if r[0] is not None]


def add_to_mirror(mirror: PartitionedTable, batch: DataFrame, batch_id: int) -> tuple[list[dt.date], DataFrame]:
    """Adds a batch to the mirror; returns its days and every mirrored row of those days.

    A replayed batch has the same rows as before and replaces its own parts of the days, so it is added once.
    Rows of other batches are neither read nor written again, and each task writes the rows that it has read.
    """
    mirror.overwrite_partitions(batch.withColumn(BATCH, F.lit(batch_id)), rebalance=False)
    rows = mirror.read()
    days = _touched_days(rows.where(F.col(BATCH) == batch_id))
    return days, rows.where(F.col(DAY).isin(days)).drop(BATCH)


@dataclass
class StreamRun:
    """A started streaming job and the table it keeps current."""

    query: StreamingQuery
    result: PartitionedTable

    def finish(self) -> DataFrame:
        """Processes every file available now, stops the stream and returns the stored result."""
        self.query.processAllAvailable()
        self.query.stop()
        return self.result.read()


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str | None,
           spark: SparkSession, label: str, output_mode: str = "append") -> StreamingQuery:
    checkpoint = checkpoint or f"{work_root(spark)}/cadence/streams/{unique_name(label)}"
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .start()
    )


def archive_stream_refresh(spark: SparkSession, stream: DataFrame, first_dates: DataFrame,
                           archive: PartitionedTable, mirror: PartitionedTable,
                           checkpoint: str | None = None) -> StreamRun:
    """Keeps the archive current: each batch rebuilds, whole, every ingestion day it touches.

    The rebuilt days are stamped with the batch's processing time as ``load_datetime``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        days, rows = add_to_mirror(mirror, batch, batch_id)
        if days:
            stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ") + "Z"
            archive.overwrite_partitions(archive_rows(rows, first_dates, F.lit(stamp).cast("timestamp")),
                                         days)

    return StreamRun(_start(stream, handle, checkpoint, spark, "archive_stream"), archive)


def _dates_to_chart(delivered: list[dt.date], touched: list[dt.date], charted: list[dt.date],
                    first_report_date: dt.date | None) -> list[dt.date]:
    """Report dates that look at a touched day, and those that became due but have no chart yet.

    Every calendar date from ``first_report_date`` to the last delivered day is due, also one without
    plays of its own; an earlier first day or a later last day makes more dates due.
    """
    first = first_report_date or min(delivered) + dt.timedelta(days=13)
    due = [first + dt.timedelta(days=i) for i in range((max(delivered) - first).days + 1)]

    def sees(date: dt.date, days: list[dt.date]) -> bool:
        return any(date - dt.timedelta(days=13) <= d <= date for d in days)

    return [d for d in due if sees(d, touched) or (d not in charted and sees(d, delivered))]


def delivery_triggered_charts(spark: SparkSession, stream: DataFrame, resources: DataFrame,
                              artist_names: DataFrame, charts: PartitionedTable, mirror: PartitionedTable,
                              first_report_date: dt.date | None = None, top_k: int = DEFAULT_TOP_K,
                              rank_cap: int = DEFAULT_RANK_CAP, checkpoint: str | None = None) -> StreamRun:
    """Rebuilds the country chart of every report date a batch affects, from the days seen so far.

    A batch touching day t affects each report date D with D-13 <= t <= D. Report dates ``first_report_date``, by default thirteen days after the first day seen, and end with the last.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        days, _ = add_to_mirror(mirror, batch, batch_id)
        if not days:
            return
        affected = _dates_to_chart(mirror.partitions(), days, charts.partitions(), first_report_date)
        if not affected:
            return
        seen = SimpleNamespace(plays=mirror.read().drop(BATCH), track_resources=resources, artist_names=artist_names)
        refresh_charts(seen, charts, affected, top_k=top_k, rank_cap=rank_cap)

    return StreamRun(_start(stream, handle, checkpoint, spark, "chart_stream"), charts)


def running_daily_counts(spark: SparkSession, stream: DataFrame, counts: PartitionedTable,
                         checkpoint: str | None = None) -> StreamRun:
    """Daily source counts per (day, track, country) kept in the state store and upserted per batch.

    The aggregation runs in update mode: each batch emits the current totals of the keys it changed.
    Those replace the stored rows of the same keys; a replayed batch emits the same totals again.
    """
    keys = [DAY, "isrc", "user_country_code"]
    running = stream.groupBy(*keys).agg(*MAIN_FEED.counts(F.col("stream_source"), F.col("source_uri")))

    def handle(updated: DataFrame, batch_id: int) -> None:
        updated = updated.checkpoint(eager=True)
        days = _touched_days(updated)
        if not days:
            return
        old = counts.read().where(F.col(DAY).isin(days)).alias("o")
        new = updated.alias("n")
        same_key = None
        for k in keys:
            term = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
            same_key = term if same_key is None else same_key & term
        kept = old.join(new, same_key, "left_anti")
        merged = kept.unionByName(updated.select(*counts.columns)).checkpoint(eager=True)
        counts.overwrite_partitions(merged, days, days)

    return StreamRun(_start(running, handle, checkpoint, spark, "count_stream", output_mode="update"), counts)
