"""Postcode feed: place plays in regions and US media markets, then build the same velocity base.

Plays are counted per postcode before the lookups are joined, so each lookup join sees one row per
(country, postcode, track, week) instead of one per play. Global and Ex-US totals come from those
per-postcode counts, before the lookups, so a ZIP code mapped to two media markets counts twice in
its regions but once in the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import POSTAL_FEED, DateLike, as_date
from cadence.operators.catalogue import chart_metadata
from cadence.operators.velocity import (
    MARKET_COLUMNS,
    attach_catalogue,
    daily_counts,
    global_rollups,
    range_base,
    report_window,
    track_tasks,
    weekly_counts,
    window_days,
)

POSTAL_KEYS = ("country_code", "country_name", "postal_code")


def postcode_regions_lookup(postcode_regions: DataFrame) -> DataFrame:
    """One region per (iso, postcode): the smallest, ignoring blank or NULL postcodes and regions."""
    usable = (F.col("postcode") != "") & (F.col("iso2") != "")
    return postcode_regions.where(usable).groupBy("iso", "postcode").agg(F.min("iso2").alias("iso2"))


def place_postcodes(counts: DataFrame, postcode_regions: DataFrame, zip_dma: DataFrame,
                    keys: list[str], measures: tuple[str, ...]) -> DataFrame:
    """Joins per-postcode counts to both lookups and re-sums them per region and media market.

    ``region_dma_code`` is the DMA id followed by the region code, each '' when unmatched;
    ``dma_name`` is '' when unmatched. The ZIP lookup is not deduplicated: a ZIP in two markets
    counts in both. Matching is exact on (country, postcode).
    """
    regions = postcode_regions_lookup(postcode_regions)
    dmas = zip_dma.select("country_code", "zip_code", "dma_id", F.col("dma_name").alias("zip_dma_name"))
    c = counts.alias("c")
    joined = (
        c.join(regions.alias("r"),
               (F.col("c.country_code") == F.col("r.iso")) & (F.col("c.postal_code") == F.col("r.postcode")),
               "left")
        .join(dmas.alias("z"),
              (F.col("c.country_code") == F.col("z.country_code")) & (F.col("c.postal_code") == F.col("z.zip_code")),
              "left")
    )
    placed = joined.select(
        *[F.col(f"c.{k}").alias(k) for k in keys if k != "postal_code"],
        F.concat(F.coalesce(F.col("z.dma_id"), F.lit("")), F.coalesce(F.col("r.iso2"), F.lit(""))).alias("region_dma_code"),
        F.coalesce(F.col("z.zip_dma_name"), F.lit("")).alias("dma_name"),
        *[F.col(f"c.{m}").alias(m) for m in measures],
    )
    group = [k for k in keys if k != "postal_code"] + ["region_dma_code", "dma_name"]
    return placed.groupBy(*group).agg(*[F.sum(m).alias(m) for m in measures])


def _postal_markets(plays_postal: DataFrame) -> DataFrame:
    return plays_postal.select(
        "partition_date",
        F.col("user_country_code").alias("country_code"),
        F.col("user_country_name").alias("country_name"),
        F.col("user_postal_code").alias("postal_code"),
        "isrc",
        "stream_source",
    )


def postal_geography(plays_postal: DataFrame, postcode_regions: DataFrame, zip_dma: DataFrame) -> DataFrame:
    """Daily postcode-feed plays per track, country, region and media market."""
    counts = plays_postal.groupBy(
        "partition_date", "isrc", "user_country_code", "user_country_name",
        F.col("user_postal_code").alias("postal_code"),
    ).agg(F.count(F.lit(1)).alias("streams")).withColumnRenamed("user_country_code", "country_code")
    placed = place_postcodes(
        counts, postcode_regions, zip_dma,
        ["partition_date", "isrc", "country_code", "user_country_name", "postal_code"], ("streams",),
    )
    return placed.select(
        "partition_date", "isrc", F.col("country_code").alias("user_country_code"), "user_country_name",
        "region_dma_code", "dma_name", "streams",
    )


def _markets_with_totals(counts: DataFrame, postcode_regions: DataFrame, zip_dma: DataFrame, time: list[str]) -> DataFrame:
    """Per-postcode counts placed in regions, and their Global and Ex-US totals, marked as ``total``."""
    measures = POSTAL_FEED.measures
    regional = place_postcodes(counts, postcode_regions, zip_dma, [*time, *POSTAL_KEYS, "isrc"], measures)
    columns = [*time, *MARKET_COLUMNS, "isrc", *measures]
    return regional.select(F.lit(False).alias("total"), *columns).unionByName(
        global_rollups(counts, measures, time).select(F.lit(True).alias("total"), *columns))


def postal_market_rollup(plays_postal: DataFrame, postcode_regions: DataFrame, zip_dma: DataFrame,
                         report_date: DateLike) -> DataFrame:
    """Postcode-feed weekly counts per market and track, with Global and Ex-US totals."""
    plays_postal = window_days(plays_postal, F.date_sub(as_date(report_date), 13), as_date(report_date))
    counts = weekly_counts(_postal_markets(plays_postal), POSTAL_FEED, list(POSTAL_KEYS), report_date)
    placed = _markets_with_totals(counts, postcode_regions, zip_dma, ["report_date", "week"])
    return placed.select("report_date", *MARKET_COLUMNS, "isrc", "week", *POSTAL_FEED.measures)


def dealt_markets_postal(plays_postal: DataFrame, postcode_regions: DataFrame, zip_dma: DataFrame, metadata: DataFrame,
                         start: DateLike, end: DateLike, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Daily market counts of the tracks in ``metadata``, and ``metadata``, dealt out alike so that joins move neither.

    The counts hold their totals.
    """
    plays_postal = report_window(plays_postal, start, end)
    metadata = metadata.repartition(tasks, "isrc")
    counts = daily_counts(_postal_markets(plays_postal), POSTAL_FEED, list(POSTAL_KEYS))
    daily = _markets_with_totals(counts, postcode_regions, zip_dma, ["partition_date"]).repartition(tasks, "isrc")
    return daily.join(metadata.select("isrc"), "isrc", "left_semi"), metadata


def velocity_base_postal(plays_postal: DataFrame, postcode_regions: DataFrame, zip_dma: DataFrame,
                         resources: DataFrame, artist_names: DataFrame, report_date: DateLike | None = None,
                         start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Postcode-feed velocity base for one report date or every date in [start, end)."""
    metadata = chart_metadata(resources, artist_names)
    if report_date is not None:
        rolled = postal_market_rollup(plays_postal, postcode_regions, zip_dma, report_date)
        return attach_catalogue(rolled, metadata, POSTAL_FEED)
    tasks = track_tasks(report_window(plays_postal, start, end))
    daily, metadata = dealt_markets_postal(plays_postal, postcode_regions, zip_dma, metadata, start, end, tasks)
    return range_base(daily, metadata, POSTAL_FEED, start, end)
