"""Quick looks at the feed and comparisons of tied ranks."""

from __future__ import annotations

from collections import Counter

from cadence.operators.upkeep import compare_tie_profiles, preview_rows
from cadence.sources.tables import InputTables


def test_each_status_of_a_tie(spark):
    ddl = "country_code string, rank_lw long, streams_lw long"
    tie = lambda market, rank, streams, n: [(market, rank, streams)] * n
    ours = tie("DE", 1, 9, 2) + tie("DE", 3, 5, 3) + tie("DE", 6, 4, 2) + tie(None, None, None, 2) + tie("FR", 1, 7, 1)
    theirs = tie("DE", 1, 9, 2) + tie("DE", 3, 5, 2) + tie("DE", 5, 4, 2) + tie(None, None, None, 2) + tie("FR", 1, 7, 1)
    rows = compare_tie_profiles(spark.createDataFrame(ours, ddl), spark.createDataFrame(theirs, ddl)).collect()
    assert {tuple(r) for r in rows} == {
        ("DE", 1, 9, 2, 2, "same"), ("DE", 3, 5, 3, 2, "different"), ("DE", 6, 4, 2, 0, "actual_only"),
        ("DE", 5, 4, 0, 2, "expected_only"), (None, None, None, 2, 2, "same")}


def test_preview_holds_rows_of_the_feed(spark, tiny):
    plays = InputTables(spark, tiny).plays
    there = Counter(map(tuple, plays.collect()))
    for n in (0, 10, 10**6):
        shown = Counter(map(tuple, preview_rows(plays, n).collect()))
        assert shown.total() == min(n, there.total()) and shown <= there
