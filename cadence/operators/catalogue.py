"""Catalogue metadata: one title per catalogue entry and the artist's display names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, as_date

ENTRY_KEYS = ("isrc", "artist_id", "resource_rollup_id")


def catalogue_entries(resources: DataFrame, artist_names: DataFrame) -> DataFrame:
    """One row per distinct (isrc, artist_id, resource_rollup_id) and display name of the artist.

    The title is the smallest non-NULL ``formatted_title`` of the entry (code-point order), so the
    choice is deterministic; repeated rows collapse. Distinct (artist_id, default_name) pairs are
    left-joined, so an artist with two names fans out and one with no name keeps a NULL artist.
    Both inputs grow with the catalogue only, never with the plays.
    """
    entries = resources.groupBy(*ENTRY_KEYS).agg(F.min("formatted_title").alias("track_title"))
    names = artist_names.select("artist_id", F.col("default_name").alias("track_artist")).distinct()
    return (
        entries.join(names, "artist_id", "left")
        .select("isrc", "artist_id", "resource_rollup_id", "track_title", "track_artist")
    )


def chart_metadata(resources: DataFrame, artist_names: DataFrame) -> DataFrame:
    """The catalogue entries the charts can show: those with both an artist and a title."""
    return catalogue_entries(resources, artist_names).where(
        F.col("track_artist").isNotNull() & F.col("track_title").isNotNull()
    )


def distinct_entries(resources: DataFrame) -> DataFrame:
    """Each (isrc, artist_id, resource_rollup_id) entry once, ignoring titles and repeats."""
    return resources.select(*ENTRY_KEYS).distinct()


def catalogue_gaps(plays: DataFrame, resources: DataFrame, artist_names: DataFrame, report_date: DateLike) -> DataFrame:
    """Tracks whose plays of the fourteen days up to ``report_date`` the charts drop, why, and how many plays that are.

    A track is complete if one of its entries has a title and an artist with a name. ``likely_isrc`` is the complete
    track whose code differs in case or surrounding white space only.
    """
    day = as_date(report_date)
    played = plays.where(F.col("partition_date").between(F.date_sub(day, 13), day)).groupBy("isrc").agg(F.count("*").alias("lost_streams"))
    named = artist_names.where("default_name IS NOT NULL").select("artist_id", F.lit(True).alias("named")).distinct()
    known = resources.join(named, "artist_id", "left").groupBy("isrc").agg(
        F.max(F.col("formatted_title").isNotNull()).alias("titled"),
        F.max(F.col("formatted_title").isNotNull() & F.col("named").isNotNull()).alias("complete"))
    plain = F.lower(F.regexp_replace("isrc", r"^\s+|\s+$", "")).alias("plain_isrc")
    likely = known.where("complete").groupBy(plain).agg(F.min("isrc").alias("likely_isrc"))
    reason = F.when(F.col("complete").isNull(), "no entry").when(~F.col("titled"), "no title").otherwise("no artist")
    return (played.join(known, "isrc", "left").where("complete IS NOT TRUE").select("*", plain).join(likely, "plain_isrc", "left")
            .select(day.alias("report_date"), "isrc", "lost_streams", reason.alias("reason"), "likely_isrc"))
