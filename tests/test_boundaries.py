"""Boundary cases: week edges, rollups, source split, region rules, staleness, watermarks, readiness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.operators.charts import valid_regions
from cadence.operators.upkeep import delivery_ready, last_update, partition_ready, stale_partitions
from cadence.operators.velocity import market_rollup

D = dt.date(2024, 1, 28)
PLAY_SCHEMA = ("partition_date date, stream_date date, isrc string, user_id string, user_country_code string, "
               "user_country_name string, user_dma_number string, user_dma_name string, user_region_code string, "
               "stream_source string, source_uri string, engagement_style string, "
               "partner_report_datetime timestamp, load_datetime timestamp")


def play(day, country="GB", source="search", uri="", dma="", region="GB-X", isrc="T1"):
    t = dt.datetime(2024, 1, 1)
    return (day, day, isrc, "u", country, f"name {country}", dma, "", region, source, uri, None, t, t)


def test_week_edges(spark):
    offsets = {-14: None, -13: "LW", -7: "LW", -6: "TW", 0: "TW", 1: None}
    rows = [play(D + dt.timedelta(days=o), isrc=f"T{o}") for o in offsets]
    out = market_rollup(spark.createDataFrame(rows, PLAY_SCHEMA), D).where(F.col("country_code") == "GB")
    got = {r.isrc: r.week for r in out.collect()}
    assert got == {f"T{o}": w for o, w in offsets.items() if w}


def test_null_country_counts_in_global_only(spark):
    rows = [play(D, country=None), play(D, country="US", dma="501", region=""), play(D, country="GB")]
    out = {r.country_code: r.streams for r in market_rollup(spark.createDataFrame(rows, PLAY_SCHEMA), D).collect()
           if r.country_code in ("XX", "EX-US")}
    assert out == {"XX": 3, "EX-US": 1}


def test_playlist_with_null_uri_counts_in_total_only(spark):
    rows = [play(D, source="others_playlist", uri=None), play(D, source="others_playlist", uri=""),
            play(D, source="others_playlist", uri="playlist:1"), play(D, source="Collection")]
    r = market_rollup(spark.createDataFrame(rows, PLAY_SCHEMA), D).where(F.col("country_code") == "GB").first()
    assert (r.streams, r.streams_playlist, r.streams_undeveloped_playlist, r.streams_collection) == (4, 1, 1, 0)


def test_region_rules(spark):
    rows = [("US", "803"), ("US", "US-CA"), ("GB", "GB-LND"), ("JP", "JP-13"), ("GB", ""), ("GB", None),
            ("DE", "de-BE"), ("XX", "")]
    df = spark.createDataFrame(rows, "country_code string, region_dma_code string")
    assert {tuple(r) for r in valid_regions(df).collect()} == {("US", "803"), ("GB", "GB-LND")}
    assert {tuple(r) for r in valid_regions(df, None).collect()} == {("US", "803"), ("US", "US-CA"), ("GB", "GB-LND"),
                                                                     ("JP", "JP-13"), ("DE", "de-BE")}


def test_staleness(spark):
    t = dt.datetime(2024, 1, 10)
    src = spark.createDataFrame(
        [(dt.date(2024, 1, d), t) for d in (1, 2, 3, 4)], "partition_date date, load_datetime timestamp")
    tgt = spark.createDataFrame(
        [(dt.date(2024, 1, 2), t - dt.timedelta(hours=1)), (dt.date(2024, 1, 3), t),
         (dt.date(2024, 1, 4), t + dt.timedelta(hours=1))], "partition_date date, load_datetime timestamp")
    stale = [r.partner_load_date for r in stale_partitions(src, tgt).collect()]
    assert stale == [dt.date(2024, 1, 2), dt.date(2024, 1, 1)]


def test_watermark_of_empty_table_is_epoch(spark):
    empty = spark.createDataFrame([], "partition_date date, load_datetime timestamp")
    assert last_update(empty).first().last_update == dt.datetime(1970, 1, 1)
    micro = spark.createDataFrame([(dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 123456))],
                                  "partition_date date, load_datetime timestamp")
    assert last_update(micro).first().last_update.microsecond == 123456


def test_delivery_threshold(spark):
    rows = [(f"landing/main/dt=2024-03-0{d}/part-{i:05d}.json.gz",) for d, n in ((1, 20), (2, 21)) for i in range(n)]
    rows.append(("landing/main/README",))
    out = {r.prefix: (r.files, r.ready) for r in delivery_ready(spark.createDataFrame(rows, "path string")).collect()}
    assert out == {"landing/main/dt=2024-03-01/": (20, False), "landing/main/dt=2024-03-02/": (21, True)}


def test_readiness_lists_every_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),)] * 3, "partition_date date")
    out = [(r.partition_date.day, r.row_count, r.ready)
           for r in partition_ready(spark, df, "2024-01-01", "2024-01-03").collect()]
    assert out == [(1, 0, False), (2, 3, True), (3, 0, False)]
