"""First-year archive: plays, engagement and exact distinct listeners per track, day, country, source.

Every count is taken within one ingestion day (``partition_date`` is part of every key), so one job
over many days equals one job per day.

Plays of tracks past their first year are dropped before anything is counted. The rest are reduced
to one row per listener and finest group. Windows whose keys include the listener then mark one of a
listener's rows per group, per source and per day, and the marks are summed: distinct counts at three
grains from one read of the plays. Only the sums, a few rows per track and day, are shuffled by track,
so a hot track's audience is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, TimestampLike, as_date, as_timestamp, split_playlist_source

DAY = "partition_date"
TRACK_DAY = (DAY, "isrc", "stream_date")
LEAN_FORWARD = "Lean Forward"
LEAN_BACK = "Lean Back"
DEFAULT_HORIZON = 365
#: Log2 of a full sketch's buckets: about 0.8% standard error; small groups are kept exactly in few bytes.
SKETCH_SIZE = 14
#: Shares into which the listeners of a track are dealt to find its first day and to count them.
LISTENER_SHARES = 16
#: Plays whose listeners are counted in one task, so that its memory doesn't grow with the feed.
PLAYS_PER_TASK = 250_000

ARCHIVE_COLUMNS = (
    "isrc", "first_stream_date", "stream_date", "day_since_first_stream", "user_country_code",
    "user_country_name", "stream_source", "stream_count", "lean_forward_stream_count",
    "lean_back_stream_count", "users", "users_isrc_day_sos", "users_isrc_day_lf", "users_isrc_day",
    "load_datetime",
)
BASIC_COLUMNS = (
    "isrc", "first_stream_date", "stream_date", "day_since_first_stream", "user_country_code",
    "user_country_name", "stream_source", "total_stream_count", "lean_back_stream_count",
    "lean_forward_stream_count", "load_datetime",
)
CATALOG_COLUMNS = (
    "isrc", "first_stream_date", "stream_date", "day_since_first_stream", "user_country_code",
    "user_country_name", "stream_source", "artist_id", "resource_rollup_id", "total_stream_count",
    "lean_back_stream_count", "lean_forward_stream_count", "load_datetime",
)


def first_stream_dates(history: DataFrame) -> DataFrame:
    """Earliest play date per track in the history."""
    return history.groupBy("isrc").agg(F.min("stream_date").alias("first_stream_date"))


def release_cohort_first_dates(history: DataFrame, products: DataFrame,
                               since: DateLike = "2015-09-01") -> DataFrame:
    """First play date of each track with a product released on or after ``since``.

    A left-semi join keeps each history row once however many products qualify; NULL release
    dates never qualify.
    """
    released = products.where(F.col("earliest_resource_release_date") >= as_date(since)).select("isrc")
    return first_stream_dates(history.join(released, "isrc", "left_semi"))


def ingestion_days(plays: DataFrame, first: DateLike | None = None, last: DateLike | None = None,
                   days: Sequence[DateLike] | None = None) -> DataFrame:
    """Plays of one day (``first`` only), a range ``first``..``last`` inclusive, or a list of days."""
    day = F.col(DAY)
    if days is not None:
        return plays.where(day.isin([as_date(d) for d in days]) if days else F.lit(False))
    if first is None:
        return plays
    if last is None:
        return plays.where(day == as_date(first))
    return plays.where(day.between(as_date(first), as_date(last)))


def with_split_source(plays: DataFrame) -> DataFrame:
    return plays.withColumn("stream_source", split_playlist_source(F.col("stream_source"), F.col("source_uri")))


def with_track_age(groups: DataFrame, first_dates: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Inner-joins the track's first day and keeps ages up to ``horizon``; negative ages stay."""
    joined = groups.join(first_dates, "isrc", "inner")
    age = F.datediff(F.col("stream_date"), F.col("first_stream_date")).cast("long")
    return joined.withColumn("day_since_first_stream", age).where(F.col("day_since_first_stream") <= horizon)


def _listener_share() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(LISTENER_SHARES)).cast("int")


def _young_plays(plays: DataFrame, first_dates: DataFrame, horizon: int, tasks: int) -> DataFrame:
    """As ``with_track_age`` for single plays, with each track's listeners spread over several tasks.

    Every track's first day is there once for each share of its listeners, so that a track with a tenth of
    all plays isn't joined in one task. Plays and first days meet in ``tasks`` tasks, so that what one of them
    reads and sorts doesn't grow with the feed.
    """
    keys = ["isrc", "share"]
    dates = first_dates.select("*", F.explode(F.sequence(F.lit(0), F.lit(LISTENER_SHARES - 1))).alias("share"))
    age = F.datediff(F.col("stream_date"), F.col("first_stream_date")).cast("long")
    dealt = plays.withColumn("share", _listener_share()).repartition(tasks, *keys)
    joined = dealt.join(dates.repartition(tasks, *keys), keys).drop("share")
    return joined.withColumn("day_since_first_stream", age).where(F.col("day_since_first_stream") <= horizon)


def listener_tasks(plays: DataFrame) -> int:
    """How many tasks the listeners of ``plays`` are dealt out to."""
    return max(plays.sparkSession.sparkContext.defaultParallelism, -(-plays.count() // PLAYS_PER_TASK))


def _listener_counts(plays: DataFrame, tasks: int, extra: Sequence[str] = ()) -> DataFrame:
    """Plays and distinct listeners at all three grains, one row per (day, track, play date, country, source).

    The listeners are dealt out to ``tasks`` tasks in shares, and a share is counted where it is. ``extra`` are columns that the track and play date determine,
    carried along as keys.
    """
    track_day = [*TRACK_DAY, *extra]
    lf = F.col("engagement_style") == LEAN_FORWARD
    # A listener has few plays of a track in a day: counting them before the shuffle would only fill the memory.
    listeners = (
        with_split_source(plays).withColumn("share", _listener_share()).repartition(tasks, *TRACK_DAY, "share")
        .groupBy(*track_day, "share", "user_id", "stream_source", "user_country_code", "user_country_name")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(lf).alias("lf_plays"))
    )
    # The three windows ask for the same order of rows, so one shuffle and one sort serve them all.
    source, country, name = "stream_source", "user_country_code", "user_country_name"
    in_day = Window.partitionBy(*track_day, "share", "user_id").orderBy(source, country, name)
    in_source = Window.partitionBy(*track_day, "share", "user_id", source).orderBy(country, name)
    in_group = Window.partitionBy(*track_day, "share", "user_id", source, country).orderBy(name)
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = F.col("user_id").isNotNull()
    marked = listeners.select(
        "*",
        (known & (F.row_number().over(in_day) == 1)).alias("first_in_day"),
        (F.max("lf_plays").over(whole_day) > 0).alias("engaged"),
        (known & (F.row_number().over(in_source) == 1)).alias("first_in_source"),
        (known & (F.row_number().over(in_group) == 1)).alias("first_in_group"),
    )
    named = marked.groupBy(*track_day, "share", source, country, name).agg(
        F.sum("plays").alias("plays"),
        F.sum("lf_plays").alias("lf_plays"),
        F.count_if("first_in_group").alias("in_group"),
        F.count_if("first_in_source").alias("in_source"),
        F.count_if("first_in_day").alias("in_day"),
        F.count_if(F.col("first_in_day") & F.col("engaged")).alias("engaged"),
    )
    groups = named.repartition(tasks, *TRACK_DAY).groupBy(*track_day, source, country).agg(
        F.min(name).alias(name),
        F.sum("plays").alias("stream_count"),
        F.sum("lf_plays").alias("lean_forward_stream_count"),
        F.sum("in_group").alias("users"),
        *[F.sum(c).alias(c) for c in ("in_source", "in_day", "engaged")],
    )
    day = Window.partitionBy(*track_day)
    return groups.select(
        "*",
        F.sum("in_source").over(Window.partitionBy(*track_day, source)).alias("users_isrc_day_sos"),
        F.sum("engaged").over(day).alias("users_isrc_day_lf"),
        F.sum("in_day").over(day).alias("users_isrc_day"),
    )


def _archive_select(counts: DataFrame, load_time: TimestampLike, with_day_listeners: bool = True) -> DataFrame:
    age = F.datediff(F.col("stream_date"), F.col("first_stream_date")).cast("long")
    day_cols = ["users_isrc_day"] if with_day_listeners else []
    return counts.select(
        DAY, "isrc", "first_stream_date", "stream_date", age.alias("day_since_first_stream"), "user_country_code",
        "user_country_name", "stream_source", "stream_count", "lean_forward_stream_count",
        (F.col("stream_count") - F.col("lean_forward_stream_count")).alias("lean_back_stream_count"),
        "users", "users_isrc_day_sos", "users_isrc_day_lf", *day_cols, as_timestamp(load_time).alias("load_datetime"),
    )


def archive_rows(plays: DataFrame, first_dates: DataFrame, load_time: TimestampLike,
                 horizon: int = DEFAULT_HORIZON, with_day_listeners: bool = True) -> DataFrame:
    """Archive rows of every ingestion day in ``plays``, keyed by ``partition_date`` first.

    ``with_day_listeners=False`` is the reduced form: it omits ``users_isrc_day``, the distinct count
    per track and day. A filter on ``day_since_first_stream`` reaches the plays before they are counted.
    """
    tasks = listener_tasks(plays)
    young = _young_plays(plays, first_dates, horizon, tasks)
    return _archive_select(_listener_counts(young, tasks, ["first_stream_date"]), load_time, with_day_listeners)


def _sketch(column) -> Column:
    return F.hll_sketch_agg(column, SKETCH_SIZE)


def approx_archive_rows(plays: DataFrame, first_dates: DataFrame, load_time: TimestampLike,
                        horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """As ``archive_rows`` with HyperLogLog estimates instead of exact distinct listener counts.

    Plays are sketched once at the finest grain, with no shuffle per listener; the coarser grains
    merge those sketches.
    """
    lf = F.col("engagement_style") == LEAN_FORWARD
    track_day = [*TRACK_DAY, "first_stream_date"]
    groups = with_split_source(with_track_age(plays, first_dates, horizon)).groupBy(
        *track_day, "user_country_code", "stream_source").agg(
        F.min("user_country_name").alias("user_country_name"),
        F.count(F.lit(1)).alias("stream_count"),
        F.count_if(lf).alias("lean_forward_stream_count"),
        _sketch(F.col("user_id")).alias("all"),
        _sketch(F.when(lf, F.col("user_id"))).alias("engaged"),
    )
    day, source = Window.partitionBy(*track_day), Window.partitionBy(*track_day, "stream_source")

    def merged(column: str, window) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column).over(window))

    counts = groups.select(
        "*", F.hll_sketch_estimate("all").alias("users"), merged("all", source).alias("users_isrc_day_sos"),
        merged("engaged", day).alias("users_isrc_day_lf"), merged("all", day).alias("users_isrc_day"))
    return _archive_select(counts, load_time)


def _engagement_counts() -> list:
    style = F.col("engagement_style")
    return [
        F.count("user_id").alias("total_stream_count"),
        F.count_if(style == LEAN_BACK).alias("lean_back_stream_count"),
        F.count_if(style == LEAN_FORWARD).alias("lean_forward_stream_count"),
    ]


def archive_rows_basic(plays: DataFrame, first_dates: DataFrame, load_time: TimestampLike,
                       horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Earlier archive form: raw source, plays with a listener and explicit engagement counts."""
    keys = [*TRACK_DAY, "user_country_code", "user_country_name", "stream_source"]
    groups = with_track_age(plays.groupBy(*keys).agg(*_engagement_counts()), first_dates, horizon)
    return groups.select(DAY, *BASIC_COLUMNS[:-1], as_timestamp(load_time).alias("load_datetime"))


def archive_rows_catalog(plays: DataFrame, first_dates: DataFrame, entries: DataFrame,
                         load_time: TimestampLike, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Archive form keyed also by catalogue entry, with the playlist split and engagement counts.

    ``entries`` must hold each (isrc, artist_id, resource_rollup_id) once; the counts are taken
    before the fan-out to entries, so a duplicated catalogue row cannot inflate them.
    """
    keys = [*TRACK_DAY, "user_country_code", "user_country_name", "stream_source"]
    groups = with_split_source(plays).groupBy(*keys).agg(*_engagement_counts())
    groups = with_track_age(groups, first_dates, horizon).join(entries, "isrc", "inner")
    return groups.select(DAY, *CATALOG_COLUMNS[:-1], as_timestamp(load_time).alias("load_datetime"))


def windowed_play_counts(plays: DataFrame) -> DataFrame:
    """Plays and Lean Forward plays per (day, track, play date, country, split source)."""
    lf = F.col("engagement_style") == LEAN_FORWARD
    counts = with_split_source(plays).groupBy(*TRACK_DAY, "user_country_code", "stream_source").agg(
        F.count(F.lit(1)).alias("stream_count"), F.count_if(lf).alias("lean_forward_stream_count")
    )
    return counts.withColumn("lean_back_stream_count",
                             F.col("stream_count") - F.col("lean_forward_stream_count"))


def distinct_listeners(plays: DataFrame) -> DataFrame:
    """Exact distinct listeners at the three grains, plus engaged listeners, for every group."""
    return _listener_counts(plays, listener_tasks(plays)).select(
        *TRACK_DAY, "user_country_code", "stream_source", "users", "users_isrc_day_sos", "users_isrc_day_lf",
        "users_isrc_day")


def approx_daily_listeners(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per (day, track, play date) in one aggregation."""
    return plays.groupBy(*TRACK_DAY).agg(F.hll_sketch_estimate(_sketch(F.col("user_id"))).alias("approx_users"))


def age_slice(archive: DataFrame, age: int) -> DataFrame:
    """Rows of exactly one track age."""
    return archive.where(F.col("day_since_first_stream") == age)
