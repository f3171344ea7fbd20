"""Audience reports against plain versions of them: estimates within their bounds, all else exactly."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadence.operators import audience, duplicates, graphs, levels
from cadence.plans import audience_runs
from cadence.sources.storage import stored
from cadence.sources.tables import InputTables
from cadence.streaming.reconciliation import reconcile_deliveries


@pytest.fixture(scope="module")
def plays(odd):
    return pq.read_table(f"{odd}/plays.parquet").to_pylist()


def test_overlap_of_top_tracks(spark, odd, plays):
    streams, listeners = defaultdict(Counter), defaultdict(set)
    for p in plays:
        if p["isrc"] is not None and "2024-04-22" <= str(p["partition_date"]) <= "2024-04-28":
            for market in (p["user_country_code"], "XX"):
                streams[market][p["isrc"]] += 1
                listeners[market, p["isrc"]] |= {p["user_id"]} - {None}
    expected = {}
    for market, counts in streams.items():
        top = sorted(counts, key=lambda isrc: (-counts[isrc], isrc))[:50]
        expected |= {(market, a, b): (listeners[market, a], listeners[market, b]) for a, b in itertools.combinations(sorted(top), 2)}
    rows = audience_runs.audience_overlap(spark, odd).collect()
    assert len(rows) == len(expected)
    for r in rows:
        a, b = expected[r["country_code"], r["isrc_a"], r["isrc_b"]]
        found = np.array([r["listeners_a"], r["listeners_b"], r["shared_listeners"]])
        assert (np.abs(found - [len(a), len(b), len(a & b)]) <= 0.05 * len(a | b)).all()


def test_similar_tracks_are_exact_and_nearly_complete(spark):
    rng = random.Random(1)
    audiences = {}
    for n in range(400):
        if n % 2:  # shares between none and all listeners with the track before
            before = audiences[f"t{n - 1}"]
            audiences[f"t{n}"] = set(rng.sample(sorted(before), rng.randint(1, len(before)))) | {rng.randint(0, 9999) for _ in range(rng.randint(0, 20))}
        else:
            audiences[f"t{n}"] = {rng.randint(0, 9999) for _ in range(rng.randint(2, 60))}
    rows = [(isrc, f"u{u}") for isrc, users in audiences.items() for u in users for _ in range(1 + u % 2)] + [(None, "u1"), ("t0", None)]
    expected = {}
    for a, b in itertools.combinations(sorted(audiences), 2):
        shared, either = len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b])
        if min(len(audiences[a]), len(audiences[b])) >= 5 and shared / either >= 0.2:
            expected[a, b] = (len(audiences[a]), len(audiences[b]), shared, shared / either)
    from cadence.operators.audience import similar_tracks
    found = {(r[0], r[1]): tuple(r)[2:] for r in similar_tracks(spark.createDataFrame(rows, "isrc string, user_id string")).collect()}
    assert found.items() <= expected.items() and len(found) >= 0.9 * len(expected) > 100


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_duplicates_equal_a_comparison_of_all_titles(spark):
    rng = random.Random(2)
    letters, titles = "abcé漢😀 -", []
    for _ in range(60):
        title = "".join(rng.choices(letters, k=rng.choice([3, 8, 9, 10, 11, 19, 20, 22, 39, 41, 99, 101, 130])))
        for _ in range(3):
            titles.append(title)
            for _ in range(rng.randint(0, 1 + len(title) // 9)):
                at = rng.randrange(len(title))
                title = title[:at] + rng.choice(["", "x", title[at] + "B"]) + title[at + 1:]
    rows = [(f"i{n:03}", n // 3 % 2, t) for n, t in enumerate(titles)] + [("i000", 0, titles[2]), ("n1", None, titles[0]), ("n2", 0, None), ("n3", 0, "--")]
    groups = {isrc: {isrc} for isrc, _, _ in rows}
    forms = [(isrc, artist, duplicates.letters_and_digits(t)) for isrc, artist, t in rows]
    for (i, a, x), (j, b, y) in itertools.combinations(forms, 2):
        if i != j and a is not None and a == b and x and y and abs(len(x) - len(y)) <= max(len(x), len(y)) // 10 and edits(x, y) <= max(len(x), len(y)) // 10:
            if groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    table = spark.createDataFrame(rows, "isrc string, artist_id long, formatted_title string").repartition(3)
    found = {r["isrc"]: (r["group_isrc"], r["group_size"]) for r in duplicates.catalogue_duplicates(table).collect()}
    assert found == {i: (min(g), len(g)) for i, g in groups.items() if len(g) > 1} and len(found) > 50


def test_groups_of_long_chains(spark):
    links = [(n, n + 1) for n in range(0, 60)] + [(100, 100), (102, 101), (101, 102)]
    found = {r["node"]: r["group"] for r in graphs.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: 0 for n in range(61)}, 101: 101, 102: 101}


def test_influence_equals_a_dense_calculation(spark, odd, plays):
    artists = {}
    for r in pq.read_table(f"{odd}/track_resources.parquet").to_pylist():
        if r["artist_id"] is not None:
            artists[r["isrc"]] = min(r["artist_id"], artists.get(r["isrc"], r["artist_id"]))
    first = {}
    for p in plays:
        if p["isrc"] in artists and p["user_id"] is not None and p["partner_report_datetime"] is not None:
            key = p["user_id"], artists[p["isrc"]]
            first[key] = min(p["partner_report_datetime"], first.get(key, p["partner_report_datetime"]))
    ids = sorted({a for _, a in first})
    place, orders = {a: n for n, a in enumerate(ids)}, defaultdict(list)
    for (user, artist), when in first.items():
        orders[user].append((when, artist))
    moves = np.zeros((len(ids), len(ids)))
    for order in orders.values():
        for (_, a), (_, b) in itertools.pairwise(sorted(order)):
            moves[place[a], place[b]] += 1
    out = moves.sum(axis=1, keepdims=True)
    chances = np.where(out > 0, 0.85 * moves / np.maximum(out, 1) + 0.15 / len(ids), 1 / len(ids))
    share = np.full(len(ids), 1 / len(ids))
    for _ in range(500):
        share = share @ chances
    rows = audience_runs.artist_influence(spark, odd).collect()
    assert sorted(r["artist_id"] for r in rows) == ids and abs(sum(r["influence"] for r in rows) - 1) < 1e-9
    for r in rows:
        n = place[r["artist_id"]]
        assert r["influence"] == pytest.approx(share[n], rel=1e-7)
        assert (r["moves_in"], r["moves_out"]) == (moves[:, n].sum(), moves[n].sum())
        assert r["influence_rank"] == 1 + sum(x["influence"] > r["influence"] for x in rows)


def plain_cuts(series: list[int], penalty: float) -> tuple[int, ...]:
    """The cuts of least cost among all there are."""
    days, best = len(series), None
    for count in range(days):
        for cuts in itertools.combinations(range(1, days), count):
            cost = penalty * count
            for a, b in itertools.pairwise((0, *cuts, days)):
                plays = sum(series[a:b])
                cost -= 2 * plays * np.log(plays / (b - a)) if plays else 0
            if best is None or cost < best[0] - 1e-9:
                best = cost, cuts
    return best[1]


def test_levels_are_cut_where_the_cost_is_least():
    rng = np.random.default_rng(5)
    series = np.concatenate([rng.poisson(rng.choice([0, 1, 6, 20], (40, 3)).repeat([3, 4, 2], axis=1)), [[0] * 9, [4] * 9, [0] * 4 + [9] + [0] * 4]])
    found = levels.cut_levels(series.astype(float), 3 * np.log(9))
    assert [tuple(np.flatnonzero(row)) for row in found] == [plain_cuts(row.tolist(), 3 * np.log(9)) for row in series]


def test_breakpoints_report_both_levels(spark):
    days = [("a", f"2024-03-{d:02}") for d in range(1, 21) for _ in range(2 if d < 11 else 30)] + [("b", "2024-03-05"), (None, "2024-03-06"), ("a", "2024-02-01")]
    rows = spark.createDataFrame(days, "isrc string, day string").selectExpr("isrc", "cast(day AS date) AS partition_date")
    found = levels.play_breakpoints(rows, "2024-03-01", "2024-03-20").collect()
    assert [(r["isrc"], str(r["break_date"]), r["level_before"], r["level_after"]) for r in found] == [("a", "2024-03-11", 2.0, 30.0)]


def test_quantiles_lie_within_a_point_of_rank(spark, odd, plays):
    values = defaultdict(Counter)
    for p in plays:
        if p["user_id"] is not None and "2024-04-01" <= str(p["partition_date"]) <= "2024-04-28":
            for market in (p["user_country_code"], "XX"):
                values[market][p["partition_date"], p["user_id"]] += 1
    rows = audience_runs.listening_quantiles(spark, odd).collect()
    assert len(rows) == 6 * len(values)
    for r in rows:
        found, p = np.array(list(values[r["country_code"]].values())), r["percent"]
        assert r["listener_days"] == len(found) and r["stream_count"] in found
        assert 100 * (found < r["stream_count"]).mean() <= p + 1 and 100 * (found <= r["stream_count"]).mean() >= p - 1


def test_reconciliation_goes_on_after_a_restart(spark, tmp_path):
    files = "path string, size_bytes long, modified_at timestamp"
    loads = "partition_date date, load_datetime timestamp"

    def arrive(name, rows, ddl):
        columns = [c.split() for c in ddl.split(", ")]
        df = spark.createDataFrame(rows, ", ".join(f"{n} {'long' if t == 'long' else 'string'}" for n, t in columns))
        df.selectExpr(*[f"cast({n} AS {t}) AS {n}" for n, t in columns]).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run():
        stream = lambda name, ddl: spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
        done = reconcile_deliveries(spark, stream("files", files), {"main": stream("plays", loads)}, str(tmp_path / "totals"), str(tmp_path / "progress"))
        return {str(r["partition_date"]): (r["files"], r["bytes"], r["row_count"], r["status"]) for r in done.collect()}

    path = "landing/main/dt={}/{}"
    arrive("files", [(path.format("2024-03-01", "a/x.gz"), 5, "2024-03-02 06:00:00"), (path.format("2024-03-01", "_SUCCESS"), 1, "2024-03-09 06:00:00"),
                     (path.format("2024-03-02", "x.gz"), 7, "2024-03-03 06:00:00"), (path.format("2024-02-30", "x.gz"), 7, "2024-03-03 06:00:00"),
                     ("landing/other/dt=2024-03-01/x.gz", 5, "2024-03-02 06:00:00"), (path.format("2024-03-01", "empty.gz"), 0, "2024-03-02 06:00:00")], files)
    arrive("plays", [("2024-03-01", "2024-03-02 05:00:00")] * 2 + [("2024-03-03", "2024-03-04 05:00:00")], loads)
    assert run() == {"2024-03-01": (1, 5, 2, "matched"), "2024-03-02": (1, 7, 0, "not loaded"), "2024-03-03": (0, 0, 1, "no files")}
    arrive("files", [(path.format("2024-03-01", "late.gz"), 4, "2024-03-05 06:00:00")], files)
    arrive("plays", [("2024-03-02", "2024-03-04 05:00:00")], loads)
    expected = {"2024-03-01": (2, 9, 2, "files waiting"), "2024-03-02": (1, 7, 1, "matched"), "2024-03-03": (0, 0, 1, "no files")}
    assert run() == expected and run() == expected


def test_listeners_of_a_track_are_stored_together(spark, tiny, monkeypatch):
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(audience, "stored", noted)
    audience.similar_tracks(InputTables(spark, tiny).plays)
    assert plans["audiences"].count("Exchange ") == 1 and "Exchange rangepartitioning(isrc" in plans["audiences"]
