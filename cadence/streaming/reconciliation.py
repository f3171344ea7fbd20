"""Matches delivered files with loaded plays while both arrive, to find deliveries that were never loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.storage import FlatTable

FILE_PATH = r"^landing/({feeds})/dt=(\d{{4}}-\d{{2}}-\d{{2}})/(?:.*/)?[^_/][^/]*$"
TOTALS = {"files": "sum", "bytes": "sum", "row_count": "sum", "last_delivered": "max", "last_loaded": "max"}


def file_arrivals(files: DataFrame, feeds: list[str]) -> DataFrame:
    """A row per data file of ``feeds``: markers, empty files and folders of no real date are left out."""
    pattern = FILE_PATH.format(feeds="|".join(feeds))
    day = F.try_to_date(F.regexp_extract("path", pattern, 2), "yyyy-MM-dd")
    return files.where((F.col("size_bytes") > 0) & F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).alias("feed"), day.alias("partition_date"), F.lit(1).cast("long").alias("files"),
        F.col("size_bytes").alias("bytes"), F.lit(0).cast("long").alias("row_count"), F.col("modified_at").alias("last_delivered"),
        F.lit(None).cast("timestamp").alias("last_loaded")).where("partition_date IS NOT NULL")


def play_arrivals(plays: DataFrame, feed: str) -> DataFrame:
    """A row per loaded play of ``feed``."""
    return plays.select(
        F.lit(feed).alias("feed"), "partition_date", F.lit(0).cast("long").alias("files"), F.lit(0).cast("long").alias("bytes"),
        F.lit(1).cast("long").alias("row_count"), F.lit(None).cast("timestamp").alias("last_delivered"), F.col("load_datetime").alias("last_loaded"))


def with_status(totals: DataFrame, patience: str = "1 hour") -> DataFrame:
    """Adds what the totals of a feed's day say about its delivery."""
    waiting = F.col("last_delivered") > F.col("last_loaded") + F.expr(f"INTERVAL {patience}")
    status = (F.when(F.col("row_count") == 0, "not loaded").when(F.col("files") == 0, "no files")
              .when(waiting, "files waiting").otherwise("matched"))
    return totals.select("feed", "partition_date", *TOTALS, status.alias("status"))


def reconcile_deliveries(spark: SparkSession, files: DataFrame, loads: Mapping[str, DataFrame], location: str, checkpoint: str) -> DataFrame:
    """Takes in what the streams ``files`` and ``loads`` (plays by feed) hold by now; returns the totals with their status.

    Totals per feed and day are kept as stream state, a few numbers for each, so rows may come late and in any order.
    Every batch replaces the stored totals as a whole. Started again with the same ``checkpoint`` folder, the job
    goes on after the last finished batch: it neither loses rows nor counts them twice.
    """
    arrivals = file_arrivals(files, list(loads))
    for feed, plays in loads.items():
        arrivals = arrivals.unionByName(play_arrivals(plays, feed))
    totals = arrivals.groupBy("feed", "partition_date").agg(*[getattr(F, how)(name).alias(name) for name, how in TOTALS.items()])
    stored = FlatTable(spark, location)
    (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .foreachBatch(lambda batch, _: batch.write.mode("overwrite").parquet(location)).start().awaitTermination())
    return with_status(stored.read())
