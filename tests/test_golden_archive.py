"""Worked archive cases: source split, engagement counts and distinct listeners at three grains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.operators.archive import (
    approx_archive_rows,
    archive_rows,
    archive_rows_basic,
    distinct_listeners,
    first_stream_dates,
)

P = dt.date(2024, 1, 3)
PLAY_SCHEMA = ("partition_date date, stream_date date, isrc string, user_id string, user_country_code string, "
               "user_country_name string, stream_source string, source_uri string, engagement_style string")


def plays(spark, rows):
    return spark.createDataFrame([(P, P, "T1", *r) for r in rows], PLAY_SCHEMA)


def history(spark, first=dt.date(2024, 1, 1)):
    return spark.createDataFrame([("T1", first), ("T1", first + dt.timedelta(days=5))], "isrc string, stream_date date")


# (user, country, source, uri, engagement); the listener ids are made up for the test.
GOLDEN_PLAYS = [
    ("u1", "US", "United States", "search", "", "Lean Forward"),
    ("u1", "US", "United States", "search", "", "Lean Back"),
    ("u2", "US", "United States", "search", "", None),
    ("u1", "GB", "United Kingdom", "search", "", "Lean Forward"),
    ("u3", "US", "United States", "others_playlist", "uri", "Lean Back"),
    ("u2", "US", "United States", "others_playlist", "", "Lean Forward"),
    (None, "US", "United States", "others_playlist", None, "Lean Back"),
]
GOLDEN = {
    ("GB", "search"): (1, 1, 0, 1, 2, 2, 3),
    ("US", "others_playlist"): (1, 0, 1, 0, 0, 2, 3),
    ("US", "playlist"): (1, 0, 1, 1, 1, 2, 3),
    ("US", "search"): (3, 1, 2, 2, 2, 2, 3),
    ("US", "undeveloped_playlist"): (1, 1, 0, 1, 1, 2, 3),
}
COUNTS = ("stream_count", "lean_forward_stream_count", "lean_back_stream_count", "users",
          "users_isrc_day_sos", "users_isrc_day_lf", "users_isrc_day")


def test_golden_archive_day(spark):
    rows = archive_rows(plays(spark, GOLDEN_PLAYS), first_stream_dates(history(spark)), "2024-05-01 00:00:00")
    got = {(r.user_country_code, r.stream_source): tuple(r[c] for c in COUNTS) for r in rows.collect()}
    assert got == GOLDEN
    one = rows.first()
    assert one.day_since_first_stream == 2 and one.first_stream_date == dt.date(2024, 1, 1)
    assert one.load_datetime == dt.datetime(2024, 5, 1)


def test_approximate_archive_matches_small_groups(spark):
    rows = approx_archive_rows(plays(spark, GOLDEN_PLAYS), first_stream_dates(history(spark)), "2024-05-01 00:00:00")
    got = {(r.user_country_code, r.stream_source): tuple(r[c] for c in COUNTS) for r in rows.collect()}
    assert got == GOLDEN


def test_age_bounds(spark):
    ages = [-1, 0, 365, 366]
    rows = [(P, P - dt.timedelta(days=0), f"T{a}", "u", "US", "US", "search", "", None) for a in ages]
    df = spark.createDataFrame(rows, PLAY_SCHEMA)
    hist = spark.createDataFrame([(f"T{a}", P - dt.timedelta(days=a)) for a in ages], "isrc string, stream_date date")
    kept = {r.isrc for r in archive_rows(df, first_stream_dates(hist), "2024-05-01 00:00:00").collect()}
    assert kept == {"T-1", "T0", "T365"}


def test_unknown_tracks_drop(spark):
    df = plays(spark, GOLDEN_PLAYS).withColumn("isrc", F.lit("t1"))
    assert archive_rows(df, first_stream_dates(history(spark)), "2024-05-01 00:00:00").isEmpty()


def test_basic_form_counts_listened_plays_and_explicit_styles(spark):
    rows = archive_rows_basic(plays(spark, GOLDEN_PLAYS), first_stream_dates(history(spark)), "2024-05-01 00:00:00")
    got = {(r.user_country_code, r.stream_source): (r.total_stream_count, r.lean_back_stream_count,
                                                     r.lean_forward_stream_count) for r in rows.collect()}
    assert got == {("US", "search"): (3, 1, 1), ("GB", "search"): (1, 0, 1), ("US", "others_playlist"): (2, 2, 1)}


def test_listener_grains_are_nested(spark, small):
    df = distinct_listeners(spark.read.parquet(f"{small}/plays.parquet"))
    bad = df.where((F.col("users") > F.col("users_isrc_day_sos")) | (F.col("users_isrc_day_sos") > F.col("users_isrc_day"))
                   | (F.col("users_isrc_day_lf") > F.col("users_isrc_day")))
    assert bad.isEmpty()
