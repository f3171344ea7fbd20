"""Reports with small limits (top-k 20, rank cap 50, age horizon 14) so that every limit takes effect."""

from __future__ import annotations

import pytest
from cadence.operators.archive import archive_rows, first_stream_dates, ingestion_days
from cadence.operators.charts import COUNTRY_MARKET
from cadence.plans import chart_runs, chart_sql
from cadence.plans.archive_sql import ONE_DAY, archive_sql
from cadence.sources.tables import InputTables
from support import compare_with_sql


def test_country_chart_small_limits(spark, small):
    df = chart_runs.trending_countries(spark, small, top_k=20, rank_cap=50)
    sql = chart_sql._chart(chart_sql.main_base_ctes(), chart_sql.MAIN_CHART_SOURCES, regions=False, top_k=20, cap=50)
    assert compare_with_sql(df, small, sql) is None


def test_archive_short_horizon(spark, small):
    t = InputTables(spark, small)
    rows = archive_rows(ingestion_days(t.plays, "2024-04-15"), first_stream_dates(t.track_history),
                        "2024-05-01 00:00:00", horizon=14).drop("partition_date")
    assert compare_with_sql(rows, small, archive_sql(ONE_DAY, horizon=14)) is None
    assert rows.count() > 0
