"""Runnable audience and catalogue reports over a folder of input tables, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike
from cadence.operators import audience, catalogue, duplicates, forecast, levels, upkeep
from cadence.sources import storage
from cadence.sources.tables import InputTables, table_path
from cadence.streaming.reconciliation import reconcile_deliveries


def audience_overlap(spark: SparkSession, root: str, report_date: DateLike = "2024-04-28", k: int = 50) -> DataFrame:
    """Estimated listeners of each pair of a market's top tracks, and those they share."""
    return audience.audience_overlap(InputTables(spark, root).plays, report_date, k)


def similar_tracks(spark: SparkSession, root: str, least_similarity: float = 0.2, least_audience: int = 5) -> DataFrame:
    """Pairs of tracks that largely share their listeners."""
    return audience.similar_tracks(InputTables(spark, root).plays, least_similarity, least_audience)


def catalogue_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of track codes that stand for the same recording."""
    return duplicates.catalogue_duplicates(InputTables(spark, root).track_resources)


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Files and plays of every feed and day, with what is missing, from all three tables read as streams."""
    # a pattern as the path lets a table be one file as well as a folder of files
    stream = lambda name: spark.readStream.schema(getattr(InputTables(spark, root), name).schema).parquet(table_path(root, name) + "*")
    return reconcile_deliveries(spark, stream("delivered_files"), {"main": stream("plays"), "postal": stream("postal_loads")},
                                storage.new_location(spark, "reconciliation"), storage.new_location(spark, "reconciliation_progress"))


def artist_influence(spark: SparkSession, root: str) -> DataFrame:
    """Artists ranked by how listeners move between them."""
    t = InputTables(spark, root)
    return audience.artist_influence(t.plays, t.track_resources)


def listener_survival(spark: SparkSession, root: str, since: DateLike = "2024-03-01", gap: int = 14) -> DataFrame:
    """How long listeners keep returning to each new track."""
    t = InputTables(spark, root)
    return audience.listener_survival(t.plays, t.track_history, since, gap)


def play_breakpoints(spark: SparkSession, root: str, first: DateLike = "2024-03-01", last: DateLike = "2024-04-29") -> DataFrame:
    """Days on which a track's level of daily plays changes."""
    return levels.play_breakpoints(InputTables(spark, root).plays, first, last)


def listening_quantiles(spark: SparkSession, root: str, first: DateLike = "2024-04-01", last: DateLike = "2024-04-28") -> DataFrame:
    """Percentiles of daily plays per listener and market, answered from summaries that are stored once per day."""
    summaries = storage.stored(levels.daily_spread(InputTables(spark, root).plays), "daily_spread")
    return levels.listening_quantiles(summaries, first, last)


def playlist_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many listeners each playlist won for a track."""
    return audience.playlist_impact(InputTables(spark, root).plays)


def catalogue_gaps(spark: SparkSession, root: str, report_date: DateLike = "2024-04-28") -> DataFrame:
    """Tracks that the charts leave out for want of catalogue data."""
    t = InputTables(spark, root)
    return catalogue.catalogue_gaps(t.plays, t.track_resources, t.artist_names, report_date)


def redelivery_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The main feed with plays of days delivered twice counted once, stored by day beside the counts of each day."""
    clean = upkeep.without_redeliveries(InputTables(spark, root).plays)
    name = storage.unique_name("clean_feed")
    table = storage.PartitionedTable(spark, name, storage.new_location(spark, name), storage.schema_of(clean), "partition_date")
    table.overwrite_partitions(clean, rebalance=False)
    daily = table.read().groupBy("partition_date").agg(F.sum("delivered_count").alias("delivered"), F.sum("stream_count").alias("kept"))
    storage.stored(daily, "redelivered_days")
    return table.read()


def breakout_forecast(spark: SparkSession, root: str, report_date: DateLike = "2024-04-22") -> DataFrame:
    """Plays expected of every track in the coming week; the error for a week held out before is stored beside them."""
    weeks = storage.stored(forecast.weekly_plays(InputTables(spark, root).plays, report_date), "weekly_plays")
    storage.stored(forecast.held_out_error(weeks), "forecast_error")
    return forecast.breakout_forecast(weeks, report_date)
