"""How much is listened: days on which a track's level changes, and the spread of plays per listener."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, as_date
from cadence.operators.audience import ALL_MARKETS

#: Costs that differ by less are equal.
EQUAL = 1e-9
#: Tracks whose days are cut at once.
TRACKS_AT_ONCE = 1000
#: Entries of a quantile sketch; its error is well below half a percentage point of rank.
SKETCH_SIZE = 800
PERCENTS = (10, 25, 50, 75, 90, 99)


def cut_levels(series: np.ndarray, penalty: float) -> np.ndarray:
    """Where each row of ``series`` is cut into runs of one level: true at the first day of a later run.

    The cost of a run is that of its plays under a Poisson rate, and each cut costs ``penalty``. Among equal costs
    fewer cuts win, then earlier ones. Solved from the last day backwards, for all rows at once.
    """
    rows, days = series.shape
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(series, axis=1)], axis=1)
    cost, cuts = np.zeros((rows, days + 1)), np.zeros((rows, days + 1), int)
    follow = np.full((rows, days + 1), days)  # first day of the next run
    for first in range(days - 1, -1, -1):
        ends = np.arange(first + 1, days + 1)
        plays = sums[:, ends] - sums[:, first:first + 1]
        run = -2 * plays * np.log(np.where(plays > 0, plays, 1) / (ends - first))
        run = np.where(plays > 0, run, 0.0)
        later = ends < days
        total, number = run + cost[:, ends] + penalty * later, cuts[:, ends] + later
        number = np.where(total <= total.min(axis=1, keepdims=True) + EQUAL, number, days + 1)
        best = number.argmin(axis=1)  # the first of the fewest
        at = np.arange(rows)
        cost[:, first], cuts[:, first], follow[:, first] = total[at, best], number[at, best], ends[best]
    out, at, where = np.zeros((rows, days), bool), np.arange(rows), follow[:, 0]
    while len(at):
        at, where = at[where < days], where[where < days]
        out[at, where] = True
        where = follow[at, where]
    return out


def play_breakpoints(plays: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """Days from which a track is played at another level than before, with both levels in plays a day."""
    start, end = (dt.date.fromisoformat(d) if isinstance(d, str) else d for d in (first, last))
    days = (end - start).days + 1
    penalty = 3 * np.log(days)
    day = F.datediff("partition_date", as_date(first))
    daily = (plays.where(F.col("isrc").isNotNull() & F.col("partition_date").between(as_date(first), as_date(last)))
             .groupBy("isrc", day.alias("day")).agg(F.count("*").alias("plays")))
    tracks = daily.groupBy("isrc").agg(F.collect_list("day").alias("days"), F.collect_list("plays").alias("plays"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TRACKS_AT_ONCE) for b in batches for i in range(0, len(b), TRACKS_AT_ONCE)):
            series = np.zeros((len(batch), days))
            row = np.repeat(np.arange(len(batch)), batch.column("days").value_lengths().to_numpy())
            series[row, batch.column("days").flatten().to_numpy()] = batch.column("plays").flatten().to_numpy()
            marks = cut_levels(series, penalty)
            marks[:, 0] = True  # every run's first day
            track, begins = np.nonzero(marks)
            ends = np.where(np.append(track[1:], -1) == track, np.append(begins[1:], 0), days)
            sums = np.concatenate([np.zeros((len(batch), 1)), np.cumsum(series, axis=1)], axis=1)
            level = (sums[track, ends] - sums[track, begins]) / (ends - begins)
            breaks = np.flatnonzero(begins > 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("isrc").take(pa.array(track[breaks])), pa.array(begins[breaks], pa.int32()),
                pa.array(level[breaks - 1]), pa.array(level[breaks])], names=["isrc", "day", "level_before", "level_after"])

    found = tracks.mapInArrow(cut, "isrc string, day int, level_before double, level_after double")
    return found.select("isrc", F.date_add(as_date(first), F.col("day")).alias("break_date"), "level_before", "level_after")


def daily_spread(plays: DataFrame) -> DataFrame:
    """One summary per ingestion day and market of the plays per listener: ``listeners`` and a ``sketch`` of their plays."""
    per_listener = (plays.where("user_id IS NOT NULL").groupBy("partition_date", "user_country_code", "user_id")
                    .agg(F.count("*").alias("plays")))
    markets = per_listener.select("partition_date", "user_id", "plays", F.explode(F.array("user_country_code", F.lit(ALL_MARKETS))).alias("country_code"))
    values = markets.groupBy("partition_date", "country_code", "user_id").agg(F.sum("plays").alias("plays"))
    return values.groupBy("partition_date", "country_code").agg(
        F.count("*").alias("listeners"), F.kll_sketch_agg_bigint("plays", SKETCH_SIZE).alias("sketch"))


def listening_quantiles(summaries: DataFrame, first: DateLike, last: DateLike, percents: tuple[int, ...] = PERCENTS) -> DataFrame:
    """Percentiles of the daily plays per listener from ``first`` to ``last``, from the summaries of those days alone."""
    merged = (summaries.where(F.col("partition_date").between(as_date(first), as_date(last))).groupBy("country_code")
              .agg(F.sum("listeners").alias("listener_days"), F.kll_merge_agg_bigint("sketch").alias("sketch")))
    found = [F.struct(F.lit(p).cast("long").alias("percent"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias("stream_count"))
             for p in percents]
    return merged.select("country_code", "listener_days", F.explode(F.array(*found)).alias("at")).select(
        "country_code", "at.percent", "listener_days", "at.stream_count")
