"""Plan checks: filters reach the scan, the plays are scanned once, and no Python runs per row."""

from __future__ import annotations

import re

import pytest
from cadence.operators import archive, upkeep
from cadence.plans import archive_runs, chart_runs
from cadence.sources.tables import InputTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    """The adaptive plan as executed, after shuffle stages have been reused."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_velocity_base_scans_plays_once_with_day_filter(spark, tiny):
    text = final_plan(chart_runs.velocity_base(spark, tiny))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "plays.parquet" in line]
    assert len(scans) == 1
    assert "PushedFilters: [IsNotNull(partition_date), GreaterThanOrEqual(partition_date," in scans[0]


def test_archive_day_pushes_the_day_and_prunes_columns(spark, tiny):
    text = plan(archive_runs.archive_daily(spark, tiny))
    scan = next(line for line in text.splitlines() if "FileScan parquet" in line and "plays.parquet" in line)
    assert "EqualTo(partition_date," in scan
    assert "partner_report_datetime" not in scan and "user_dma_name" not in scan


def test_no_python_evaluation_in_reports(spark, tiny):
    for df in (chart_runs.trending_countries(spark, tiny), chart_runs.trending_regions_postal(spark, tiny),
               archive_runs.archive_daily(spark, tiny), archive_runs.distinct_listeners(spark, tiny)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_listener_counts_read_plays_once_and_shuffle_by_listener(spark, tiny):
    """Rows of single listeners are shuffled by the listener too, and only sums by the track alone."""
    for df in (archive_runs.distinct_listeners(spark, tiny), archive_runs.archive_daily(spark, tiny)):
        text = final_plan(df)
        assert len([line for line in text.splitlines() if "FileScan parquet" in line and "plays.parquet" in line]) == 1
        windows = [line for line in text.splitlines() if "row_number()" in line and "Window [" in line]
        assert windows and all("user_id" in line.split("windowspecdefinition(")[1] for line in windows)
        assert "collect_set" not in text


def test_tasks_that_count_listeners_grow_in_number_not_in_size(spark, tiny, monkeypatch):
    monkeypatch.setattr(archive, "PLAYS_PER_TASK", 100)
    tasks = -(-InputTables(spark, tiny).plays.count() // 100)
    dealt = re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan(archive_runs.distinct_listeners(spark, tiny)))
    assert tasks > 4 and [int(n) for n in dealt] == [tasks, tasks]


def test_plays_are_shuffled_once_to_find_redeliveries(spark, tiny):
    text = plan(upkeep.without_redeliveries(InputTables(spark, tiny).plays))
    assert len(re.findall(r"Exchange \w+partitioning", text)) == 1


def test_plays_of_one_track_are_joined_in_several_tasks(spark, tiny):
    """The join with the first days has the listener's share in its key, so that no track lands in one task."""
    joins = [line for line in plan(archive_runs.archive_daily(spark, tiny)).splitlines() if "Join [" in line]
    assert joins and all("share#" in line for line in joins)


def test_one_track_age_is_kept_before_counting(spark, tiny):
    """The shuffles of an age slice follow the filter on that age."""
    text = plan(archive_runs.age_slice(spark, tiny, age=30))
    first_filter = max(i for i, line in enumerate(text.splitlines()) if "= 30)" in line)
    first_count = max(i for i, line in enumerate(text.splitlines()) if "HashAggregate" in line and "user_id" in line)
    assert first_filter > first_count


def test_listeners_are_shuffled_once_before_they_are_summed(spark, tiny):
    """Every shuffle of a listener count has as many tasks as the plays call for, not as the session has by default."""
    text = plan(archive.distinct_listeners(InputTables(spark, tiny).plays))
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and all("REPARTITION_BY_NUM" in line for line in shuffles)
