"""Next week's plays of every track, learned from how earlier weeks followed the weeks before them.

A track is described by its plays in the last four weeks and the last three days, all as logarithms, and
a linear model of these predicts the logarithm of the next week's plays. The same sums of products over
all tracks that fit the model are taken by Spark; only they come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import DateLike, as_date
from cadence.operators.numbering import numbered

#: Weeks that describe a track.
WEEKS = 4
#: Earlier weeks whose plays the model learns to predict.
LEARNED = 3
#: The forecast without any examples: as many plays as in the last week.
SAME_AGAIN = np.array([0.0, 1] + [0] * (WEEKS + 1))
#: How many examples' worth of trust SAME_AGAIN gets.
TRUST = 0.1


def weekly_plays(plays: DataFrame, report_date: DateLike) -> DataFrame:
    """Plays of each track per week up to ``report_date``: ``week_0`` is the last, ``recent_0`` its last three days.

    Later plays are never read. Tracks without a code are left out.
    """
    day = as_date(report_date)
    ago = F.datediff(day, "partition_date")
    weeks = range(WEEKS + LEARNED)
    seen = plays.where(F.col("isrc").isNotNull() & F.col("partition_date").between(F.date_sub(day, 7 * len(weeks) - 1), day))
    return seen.groupBy("isrc").agg(*[F.count_if(ago.between(7 * w, 7 * w + 6)).alias(f"week_{w}") for w in weeks],
                                    *[F.count_if(ago.between(7 * w, 7 * w + 2)).alias(f"recent_{w}") for w in weeks])


def _described(weeks: DataFrame, week: int) -> tuple[DataFrame, list[Column]]:
    """The tracks played in the four weeks up to ``week``, and the numbers that describe them then."""
    plays = [F.col(f"week_{week + i}") for i in range(WEEKS)]
    total = sum(plays[1:], plays[0])
    return weeks.where(total > 0), [F.lit(1.0), *map(F.log1p, plays), F.log1p(total), F.log1p(f"recent_{week}")]


def fit(weeks: DataFrame, learned: Iterable[int]) -> np.ndarray:
    """Weights of the numbers that describe a track, fitted to the plays of the ``learned`` weeks (0 is the last)."""
    size = len(SAME_AGAIN)
    squares, products = TRUST * np.eye(size), TRUST * SAME_AGAIN
    for week in learned:
        tracks, x = _described(weeks, week + 1)
        y = F.log1p(f"week_{week}")
        sums = tracks.agg(*[F.coalesce(F.sum(a * b), F.lit(0.0)).alias(f"s{i}_{j}") for i, a in enumerate(x) for j, b in enumerate([*x, y])]).first()
        sums = np.array(sums).reshape(size, size + 1)
        squares, products = squares + sums[:, :size], products + sums[:, size]
    # rounded, so that the order in which Spark adds up doesn't show
    return np.linalg.solve(squares, products).round(6)


def _expected(x: list[Column], weights: np.ndarray) -> Column:
    """Logarithm of one more than the plays expected, 0 at least."""
    return F.greatest(F.lit(0.0), sum((F.lit(float(w)) * c for w, c in zip(weights, x)), F.lit(0.0)))


def held_out_error(weeks: DataFrame) -> DataFrame:
    """How far a forecast of the last week was off that didn't know it, beside expecting the week before again.

    One row: ``tracks``, and root mean squares of the difference in ln(1 + plays), NULL without tracks.
    """
    weights = fit(weeks, range(1, LEARNED))
    tracks, x = _described(weeks, 1)
    error = lambda guess: F.sqrt(F.avg((guess - F.log1p("week_0")) ** 2))
    return tracks.agg(F.count("*").alias("tracks"), error(_expected(x, weights)).alias("forecast_error"),
                      error(F.log1p("week_1")).alias("same_again_error"))


def breakout_forecast(weeks: DataFrame, report_date: DateLike) -> DataFrame:
    """Plays expected of every track in the week after ``report_date``, with the change and the rank they mean.

    ``weeks`` are the ``weekly_plays`` of that date. Tracks with a play in the last four weeks have a row.
    """
    tracks, x = _described(weeks, 0)
    forecast = tracks.select("isrc", F.col("week_0").alias("streams_tw"), F.expm1(_expected(x, fit(weeks, range(LEARNED)))).alias("forecast"))
    # the rank of equal forecasts is the first place that any of them takes
    placed = numbered(forecast.withColumn("descending", -F.col("forecast")), order=["descending", "isrc"])
    ranks = placed.groupBy("descending").agg((F.min("position") + 1).alias("forecast_rank"))
    return placed.join(ranks, "descending").select(
        as_date(report_date).alias("report_date"), "isrc", "streams_tw", "forecast",
        (F.col("forecast") - F.col("streams_tw")).alias("forecast_change"), "forecast_rank")
