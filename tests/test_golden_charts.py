"""Worked chart cases: ranks, moments, suppression, masking and the top-k cut."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions.columns import MAIN_FEED
from cadence.operators.charts import trending_chart, velocity_scores

D = dt.date(2024, 1, 28)
MEASURES = MAIN_FEED.base_measures


def base_rows(spark, plays: dict[str, tuple[int | None, int | None]], country="US"):
    """Base rows of one market: {track: (last-week plays, this-week plays)}, NULL for no rows."""
    rows = []
    for track, weeks in plays.items():
        for week, n in zip(("LW", "TW"), weeks):
            if n is None:
                continue
            rows.append((D, 1, 1, f"artist {track}", f"title {track}", country, f"name {country}", "", "",
                         track, week, n) + (0,) * (len(MEASURES) - 1))
    schema = ("report_date date, artist_id bigint, resource_rollup_id bigint, track_artist string, "
              "track_title string, country_code string, country_name string, region_dma_code string, "
              "dma_name string, isrc string, week string, " + ", ".join(f"{m} bigint" for m in MEASURES))
    return spark.createDataFrame(rows, schema)


GOLDEN = {"A": (10, 50), "B": (40, 40), "C": (30, 40), "D": (None, 20), "E": (50, 10), "F": (20, None)}
EXPECTED = {
    "A": (5, 1, 4, 1.340432), "B": (2, 2, 0, -0.061717), "C": (3, 2, 1, 0.308587),
    "D": (None, 4, None, 0.375479), "E": (1, 5, -4, -1.542611), "F": (4, 6, -2, -0.460548),
}


def chart(spark, plays, **kw):
    out = trending_chart(base_rows(spark, plays), MAIN_FEED, **kw)
    return {r.isrc: r for r in out.collect()}


def test_golden_market(spark):
    got = chart(spark, GOLDEN)
    assert set(got) == set(GOLDEN)
    for track, (rank_lw, rank_tw, change, score) in EXPECTED.items():
        r = got[track]
        assert (r.rank_lw, r.rank_tw, r.rank_change) == (rank_lw, rank_tw, change)
        assert r.rank_adj_score == pytest.approx(score, abs=1e-6)


def test_unmasked_rank_and_moments(spark):
    rows = velocity_scores(base_rows(spark, GOLDEN)).collect()
    by = {r.isrc: r for r in rows}
    assert by["D"].rank_lw == 6
    moves = [r.transformed_diff for r in rows]
    mean = sum(moves) / len(moves)
    std = (sum((m - mean) ** 2 for m in moves) / (len(moves) - 1)) ** 0.5
    assert mean == pytest.approx(0.146896, abs=1e-6)
    assert std == pytest.approx(1.648706, abs=1e-6)


def test_scaled_last_week_suppresses_climbers(spark):
    scaled = {k: (None if lw is None else lw * 10, tw) for k, (lw, tw) in GOLDEN.items()}
    got = chart(spark, scaled)
    assert got["A"].rank_adj_score == 0.0 and got["C"].rank_adj_score == 0.0
    for track in "BDEF":
        assert got[track].rank_adj_score == pytest.approx(EXPECTED[track][3], abs=1e-6)
    assert {t: (got[t].rank_lw, got[t].rank_tw) for t in got} == {t: e[:2] for t, e in EXPECTED.items()}


def test_top_k_after_scoring(spark):
    got = chart(spark, GOLDEN, top_k=2)
    assert set(got) == {"A", "B", "C"}
    for track in "ABC":
        assert got[track].rank_adj_score == pytest.approx(EXPECTED[track][3], abs=1e-6)


def test_degenerate_markets_have_null_scores(spark):
    assert chart(spark, {"A": (5, 7)})["A"].rank_adj_score is None
    still = chart(spark, {"A": (9, 9), "B": (3, 3)})
    assert all(r.rank_adj_score is None for r in still.values())


def test_rank_cap_limits_moves(spark):
    plays = {f"T{i:02d}": (i + 1, 40 - i) for i in range(40)}
    capped = velocity_scores(base_rows(spark, plays), rank_cap=5).collect()
    assert max(abs(r.transformed_diff) for r in capped) <= 4.1
    uncapped = velocity_scores(base_rows(spark, plays)).collect()
    assert max(abs(r.transformed_diff) for r in uncapped) > 4.1


def test_null_country_is_one_market(spark):
    a = base_rows(spark, {"A": (1, 2), "B": (2, 1)}, country=None)
    b = base_rows(spark, {"C": (5, 5)}, country="GB")
    out = trending_chart(a.unionByName(b), MAIN_FEED).where(F.col("country_code").isNull()).collect()
    assert sorted(r.rank_tw for r in out) == [1, 2]


def test_inverted_rank_change(spark):
    out = trending_chart(base_rows(spark, GOLDEN), MAIN_FEED, invert_rank_change=True)
    got = {r.isrc: r.rank_change for r in out.collect()}
    assert got == {t: (None if e[2] is None else -e[2]) for t, e in EXPECTED.items()}
