"""The forecast against a plain version of it, and against expecting the same week again."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadence.operators import forecast
from cadence.plans import audience_runs

DAY = dt.date(2024, 4, 22)


def plain_forecast(plays, day):
    """{isrc: (plays of the last week, forecast)} of (isrc, day) pairs, track by track."""
    counts = defaultdict(Counter)
    for isrc, played in plays:
        if isrc is not None and played <= day:
            counts[isrc][(day - played).days] += 1

    def described(week):
        for isrc, days in sorted(counts.items()):
            weeks = [sum(days[7 * w + i] for i in range(7)) for w in range(week - 1, week + 4)]
            if sum(weeks[1:]):
                yield isrc, weeks, [1, *np.log1p(weeks[1:]), np.log1p(sum(weeks[1:])), np.log1p(sum(days[7 * week + i] for i in range(3)))]

    learned = [(x, np.log1p(weeks[0])) for week in (1, 2, 3) for _, weeks, x in described(week)]
    # the same week again, with the trust of a tenth of an example
    again = np.eye(7) * 0.1 ** 0.5
    x = np.vstack([again] + [x for x, _ in learned])
    weights = np.linalg.lstsq(x, np.concatenate([again[1], [y for _, y in learned]]), rcond=None)[0]
    return {isrc: (weeks[1], np.expm1(max(0, np.dot(weights, x)))) for isrc, weeks, x in described(0)}


def forecast_of(spark, plays):
    rows = spark.createDataFrame(plays, "isrc string, partition_date date")
    return forecast.breakout_forecast(forecast.weekly_plays(rows, DAY), DAY).collect()


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    plays = [(f"t{n}", DAY - dt.timedelta(days=rng.randint(-7, 60))) for n in range(60) for _ in range(rng.randint(0, n))]
    plays += [(None, DAY), ("T1", DAY), ("T2", DAY), ("old", DAY - dt.timedelta(days=28))]
    expected = plain_forecast(plays, DAY)
    rows = forecast_of(spark, plays)
    assert {r["isrc"] for r in rows} == set(expected) and "old" not in expected
    for r in rows:
        streams, plays_expected = expected[r["isrc"]]
        assert r["streams_tw"] == streams and r["forecast"] == pytest.approx(plays_expected, rel=1e-3, abs=1e-3)
        assert r["forecast_change"] == r["forecast"] - streams
        assert r["forecast_rank"] == 1 + sum(o["forecast"] > r["forecast"] for o in rows)
    ranks = {r["isrc"]: r["forecast_rank"] for r in rows}
    assert ranks["T1"] == ranks["T2"]
    assert sorted(forecast_of(spark, [p for p in plays if p[1] <= DAY])) == sorted(rows)


def test_without_a_past_the_week_comes_again(spark):
    assert forecast_of(spark, [(None, DAY)]) == []
    (row,) = forecast_of(spark, [("new", DAY)] * 3)
    assert row["forecast"] == pytest.approx(3) and row["forecast_rank"] == 1


def test_is_nearer_than_the_same_week_again(spark, small):
    after = Counter(p["isrc"] for p in pq.read_table(f"{small}/plays.parquet", columns=["isrc", "partition_date"]).to_pylist()
                    if 0 < (p["partition_date"] - DAY).days <= 7)
    rows = audience_runs.breakout_forecast(spark, small).collect()
    error = lambda name: np.sqrt(np.mean([(np.log1p(r[name]) - np.log1p(after[r["isrc"]])) ** 2 for r in rows]))
    assert len(rows) > 1000 and error("forecast") <= 0.9 * error("streams_tw")
    weeks = forecast.weekly_plays(spark.read.parquet(f"{small}/plays.parquet"), DAY)
    report = forecast.held_out_error(weeks).first()
    assert report["tracks"] > 1000 and report["forecast_error"] < 0.9 * report["same_again_error"]
