"""What listeners have in common: shared audiences, similar tracks, moves between artists, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, as_date
from cadence.operators.archive import first_stream_dates, listener_tasks
from cadence.operators.graphs import walk_shares
from cadence.operators.numbering import numbered
from cadence.sources.storage import stored

ALL_MARKETS = "XX"
#: Entries of a listener sketch, as a power of two: an error of about 0.8% of the listeners of either track.
SKETCH_SIZE = 14
#: Bands of two least hashes. Tracks that share a fifth of their listeners agree in one of them with probability 0.96.
BANDS, BAND_ROWS = 80, 2


def top_tracks(plays: DataFrame, k: int) -> DataFrame:
    """``country_code`` and ``isrc`` of the ``k`` tracks with most plays per country, and over all as ``XX``."""
    counts = plays.where("isrc IS NOT NULL").groupBy("user_country_code", "isrc").agg(F.count("*").alias("streams"))
    markets = F.explode(F.array("user_country_code", F.lit(ALL_MARKETS))).alias("country_code")
    per_market = counts.select(markets, "isrc", "streams").groupBy("country_code", "isrc").agg(F.sum("streams").alias("streams"))
    order = Window.partitionBy("country_code").orderBy(F.desc("streams"), "isrc")
    return per_market.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).select("country_code", "isrc")


def audience_overlap(plays: DataFrame, report_date: DateLike, k: int = 50) -> DataFrame:
    """Listeners of each pair of a market's ``k`` top tracks in the week up to ``report_date``, and those they share.

    Listeners are estimated from one sketch per market and top track; sketches can be intersected, so no
    listener is sent anywhere for a pair. Small audiences are exact.
    """
    day = as_date(report_date)
    week = plays.where(F.col("partition_date").between(F.date_sub(day, 6), day)).select("isrc", "user_id", "user_country_code")
    top = stored(top_tracks(week, k), "top_tracks")
    markets = F.explode(F.array("user_country_code", F.lit(ALL_MARKETS))).alias("market")
    heard = week.select("isrc", "user_id", markets)
    sketches = (heard.join(top, (heard["isrc"] == top["isrc"]) & heard["market"].eqNullSafe(top["country_code"]))
                .groupBy(top["country_code"], top["isrc"]).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("listeners")))
    sketches = stored(sketches, "listener_sketches")
    a, b = (sketches.select(F.col("country_code").alias(f"country_{s}"), F.col("isrc").alias(f"isrc_{s}"), F.col("listeners").alias(f"sketch_{s}"))
            for s in "ab")
    pairs = a.join(b, F.col("country_a").eqNullSafe(F.col("country_b")) & (F.col("isrc_a") < F.col("isrc_b")))
    return pairs.select(
        day.alias("report_date"), F.col("country_a").alias("country_code"), "isrc_a", "isrc_b",
        F.theta_sketch_estimate("sketch_a").alias("listeners_a"), F.theta_sketch_estimate("sketch_b").alias("listeners_b"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared_listeners"))


def similar_tracks(plays: DataFrame, least_similarity: float = 0.2, least_audience: int = 5) -> DataFrame:
    """Pairs of tracks whose listeners in common are at least ``least_similarity`` of those of either.

    Pairs are proposed by bands of least hashes (MinHash), which find more than nine in ten of them at the
    default similarity, and checked against the whole audiences, so the figures returned are exact.
    """
    heard = plays.where("isrc IS NOT NULL AND user_id IS NOT NULL").select("isrc", "user_id")
    # Stored by ranges of tracks, a track's listeners lie together: their least hashes are found before the shuffle.
    audience = stored(heard.repartitionByRange(listener_tasks(plays), "isrc", "user_id").distinct(), "audiences")
    listener = F.xxhash64("user_id")
    hashes = [F.min(F.xxhash64(listener, F.lit(i))).alias(f"h{i}") for i in range(BANDS * BAND_ROWS)]
    signed = audience.groupBy("isrc").agg(F.count("*").alias("listeners"), *hashes).where(F.col("listeners") >= least_audience)
    bands = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"h{b * BAND_ROWS + r}") for r in range(BAND_ROWS)]) for b in range(BANDS)])
    banded = stored(signed.select("isrc", "listeners", bands.alias("bands")), "bands")
    a, b = (banded.select(F.col("isrc").alias(f"isrc_{s}"), F.col("listeners").alias(f"listeners_{s}"), F.explode("bands").alias("band"))
            for s in "ab")
    # audiences that differ too much in size can't be similar enough
    fits = (F.least("listeners_a", "listeners_b") >= F.lit(least_similarity) * F.greatest("listeners_a", "listeners_b"))
    proposed = stored(a.join(b, "band").where((F.col("isrc_a") < F.col("isrc_b")) & fits).drop("band").distinct(), "proposed")
    # the smaller audience is looked up in the larger one
    first_smaller = F.col("listeners_a") <= F.col("listeners_b")
    sides = {"small": F.when(first_smaller, F.col("isrc_a")).otherwise(F.col("isrc_b")),
             "large": F.when(first_smaller, F.col("isrc_b")).otherwise(F.col("isrc_a"))}
    of_small = proposed.withColumns(sides).join(audience.withColumnRenamed("isrc", "small"), "small")
    shared = (of_small.join(audience.withColumnRenamed("isrc", "large"), ["large", "user_id"])
              .groupBy("isrc_a", "isrc_b", "listeners_a", "listeners_b").agg(F.count("*").alias("shared_listeners")))
    either = F.col("listeners_a") + F.col("listeners_b") - F.col("shared_listeners")
    return shared.withColumn("similarity", F.col("shared_listeners") / either).where(F.col("similarity") >= least_similarity)


def artist_influence(plays: DataFrame, resources: DataFrame) -> DataFrame:
    """Artists by the long-run share of a walk along the moves of listeners from one artist to the next.

    A listener moves from artist to artist in the order in which the artists were first heard. A track
    counts for the artist with the least id; plays without artist, listener or report time don't count.
    """
    artists = resources.where("isrc IS NOT NULL AND artist_id IS NOT NULL").groupBy("isrc").agg(F.min("artist_id").alias("artist_id"))
    heard = (plays.where("user_id IS NOT NULL AND partner_report_datetime IS NOT NULL")
             .groupBy("user_id", "isrc").agg(F.min("partner_report_datetime").alias("first"))
             .join(artists, "isrc").groupBy("user_id", "artist_id").agg(F.min("first").alias("first")))
    order = Window.partitionBy("user_id").orderBy("first", "artist_id")
    steps = heard.select(F.col("artist_id").alias("source"), F.lead("artist_id").over(order).alias("target"))
    moves = stored(steps.groupBy("source", "target").agg(F.count("*").alias("moves")), "moves")  # each artist heard is a source
    nodes = moves.select(F.col("source").alias("node")).distinct()
    between = moves.where("target IS NOT NULL")
    shares = stored(walk_shares(nodes, between), "influence")
    into = between.groupBy(F.col("target").alias("node")).agg(F.sum("moves").alias("moves_in"))
    out = between.groupBy(F.col("source").alias("node")).agg(F.sum("moves").alias("moves_out"))
    ordered = numbered(shares.withColumn("order", -F.col("share")), order=["order"])
    ranks = ordered.groupBy("share").agg((F.min("position") + 1).alias("influence_rank"))
    return shares.join(into, "node", "left").join(out, "node", "left").join(ranks, "share").select(
        F.col("node").alias("artist_id"), F.coalesce("moves_in", F.lit(0)).alias("moves_in"), F.coalesce("moves_out", F.lit(0)).alias("moves_out"),
        F.col("share").alias("influence"), "influence_rank")


def listener_survival(plays: DataFrame, history: DataFrame, since: DateLike, gap: int = 14) -> DataFrame:
    """Share of a new track's listeners who still return after so many days (the product-limit estimate).

    New tracks were first streamed on or after ``since``. A listener whose last play is ``gap`` days or more before
    the newest ingestion day has stopped; others may still return and count as long as they were seen.
    """
    new = first_stream_dates(history).where(F.col("first_stream_date") >= as_date(since))
    newest = plays.agg(F.max("partition_date")).first()[0]
    spans = (plays.where("user_id IS NOT NULL").select("isrc", "user_id", "stream_date")
             .join(new, "isrc").where(F.col("stream_date") >= F.col("first_stream_date"))
             .groupBy("isrc", "user_id").agg(F.min("stream_date").alias("first"), F.max("stream_date").alias("last")))
    stopped = F.datediff(F.lit(newest), "last") >= gap
    days = (spans.groupBy("isrc", F.datediff("last", "first").cast("long").alias("day"))
            .agg(F.count("*").alias("listeners"), F.count_if(stopped).alias("stopped")))
    by_day = Window.partitionBy("isrc").orderBy("day")
    at_risk = F.sum("listeners").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = days.withColumn("at_risk", at_risk).where("stopped > 0")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return left.select("isrc", "day", "at_risk", "stopped", F.product(1 - F.col("stopped") / F.col("at_risk")).over(so_far).alias("retention"))


def playlist_impact(plays: DataFrame) -> DataFrame:
    """Per playlist and track: plays, listeners, those who discovered the track there, and those who came back on their own.

    A listener discovers a track with the earliest play of it, and has come back with a later play that isn't from
    a playlist. If playlists tie for the earliest play, each gets the discovery.
    """
    from_playlist = F.coalesce(F.col("stream_source") == "others_playlist", F.lit(False))
    playlist = F.when(from_playlist & (F.col("source_uri") != ""), F.col("source_uri")).alias("source_uri")
    per_listener = (plays.where("isrc IS NOT NULL AND user_id IS NOT NULL AND partner_report_datetime IS NOT NULL")
                    .groupBy("isrc", "user_id", playlist).agg(
                        F.count("*").alias("streams"), F.min("partner_report_datetime").alias("first"),
                        F.max(F.when(~from_playlist, F.col("partner_report_datetime"))).alias("own")))
    track = Window.partitionBy("isrc", "user_id")
    discovered = F.col("first") == F.min("first").over(track)
    came_back = F.coalesce(F.max("own").over(track) > F.col("first"), F.lit(False))
    marked = per_listener.select("*", discovered.alias("discovered"), came_back.alias("came_back")).where("source_uri IS NOT NULL")
    return marked.groupBy("source_uri", "isrc").agg(
        F.sum("streams").alias("stream_count"), F.count("*").alias("listeners"), F.count_if("discovered").alias("discoveries"),
        F.count_if(F.col("discovered") & F.col("came_back")).alias("returned"),
    ).withColumn("return_rate", F.try_divide("returned", "discoveries"))
