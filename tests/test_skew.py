"""A track holding a third of all plays: results stay exact and whole."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from cadence.functions.columns import MAIN_FEED
from cadence.operators import archive
from cadence.operators.archive import archive_rows, first_stream_dates
from cadence.operators.charts import trending_chart
from cadence.operators.velocity import velocity_base

D = dt.date(2024, 1, 28)


def skewed_plays(spark, n=30000):
    """Made-up plays: track HOT gets every third play, the rest spread over 500 tracks and 2000 users."""
    hot = F.col("id") % 3 == 0
    return (
        spark.range(n)
        .select(
            (F.lit(D) - (F.col("id") % 14).cast("int")).alias("partition_date"),
            F.lit(D).alias("stream_date"),
            F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("T"), (F.col("id") % 500).cast("string"))).alias("isrc"),
            F.concat(F.lit("u"), (F.col("id") % 2000).cast("string")).alias("user_id"),
            F.when(F.col("id") % 4 == 0, "US").otherwise("GB").alias("user_country_code"),
            F.lit("name").alias("user_country_name"),
            F.lit("").alias("user_dma_number"),
            F.lit("").alias("user_dma_name"),
            F.lit("GB-X").alias("user_region_code"),
            F.when(F.col("id") % 2 == 0, "search").otherwise("others_playlist").alias("stream_source"),
            F.lit("playlist:1").alias("source_uri"),
            F.when(F.col("id") % 5 == 0, "Lean Forward").otherwise("Lean Back").alias("engagement_style"),
        )
    )


def test_hot_track_archive_counts(spark):
    plays = skewed_plays(spark)
    hist = spark.createDataFrame([("HOT", D)], "isrc string, stream_date date")
    rows = archive_rows(plays, first_stream_dates(hist), "2024-05-01 00:00:00")
    total = rows.agg(F.sum("stream_count")).first()[0]
    assert total == plays.where(F.col("isrc") == "HOT").count()
    day = rows.where(F.col("partition_date") == D).select("users_isrc_day").distinct().collect()
    expected = plays.where((F.col("isrc") == "HOT") & (F.col("partition_date") == D)).select("user_id").distinct().count()
    assert [r[0] for r in day] == [expected]


def test_plays_meet_first_days_in_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(archive, "PLAYS_PER_TASK", 1000)
    hist = spark.createDataFrame([("HOT", D)], "isrc string, stream_date date")
    rows = archive_rows(skewed_plays(spark), first_stream_dates(hist), "2024-05-01 00:00:00")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(isrc#\d+, share#\d+, (\d+)\)", plan)) == {"30"}


def test_hot_track_leads_every_chart(spark):
    plays = skewed_plays(spark)
    resources = spark.range(501).select(
        F.when(F.col("id") == 500, F.lit("HOT")).otherwise(F.concat(F.lit("T"), F.col("id").cast("string"))).alias("isrc"),
        F.col("id").alias("artist_id"), F.col("id").alias("resource_rollup_id"), F.lit("title").alias("formatted_title"))
    names = spark.range(501).select(F.col("id").alias("artist_id"), F.lit("artist").alias("default_name"))
    chart = trending_chart(velocity_base(plays, resources, names, report_date=D), MAIN_FEED)
    leaders = {r.country_code: r.isrc for r in chart.where(F.col("rank_tw") == 1).collect()}
    assert leaders == {"GB": "HOT", "US": "HOT", "XX": "HOT", "EX-US": "HOT"}
    assert chart.where(F.col("country_code") == "XX").count() == 501
