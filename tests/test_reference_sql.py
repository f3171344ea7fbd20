"""Each report against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cadence.plans import archive_runs, archive_sql, audience_runs, audience_sql, chart_runs, chart_sql
from support import compare_with_sql

PAIRS = {
    "velocity_base": (chart_runs.velocity_base, chart_sql.VELOCITY_BASE_SQL),
    "velocity_base_postal": (chart_runs.velocity_base_postal, chart_sql.VELOCITY_BASE_POSTAL_SQL),
    "market_rollup": (chart_runs.market_rollup, chart_sql.MARKET_ROLLUP_SQL),
    "trending_countries": (chart_runs.trending_countries, chart_sql.TRENDING_COUNTRIES_SQL),
    "trending_regions": (chart_runs.trending_regions, chart_sql.TRENDING_REGIONS_SQL),
    "trending_countries_postal": (chart_runs.trending_countries_postal, chart_sql.TRENDING_COUNTRIES_POSTAL_SQL),
    "trending_regions_postal": (chart_runs.trending_regions_postal, chart_sql.TRENDING_REGIONS_POSTAL_SQL),
    "velocity_score": (chart_runs.velocity_score, chart_sql.VELOCITY_SCORE_SQL),
    "market_rank": (chart_runs.market_rank, chart_sql.MARKET_RANK_SQL),
    "valid_regions": (chart_runs.valid_regions, chart_sql.VALID_REGIONS_SQL),
    "daily_source_counts": (chart_runs.daily_source_counts, chart_sql.DAILY_SOURCE_COUNTS_SQL),
    "daily_source_counts_postal": (chart_runs.daily_source_counts_postal, chart_sql.DAILY_SOURCE_COUNTS_POSTAL_SQL),
    "catalogue_entries": (chart_runs.catalogue_entries, chart_sql.CATALOGUE_ENTRIES_SQL),
    "postal_geography": (chart_runs.postal_geography, chart_sql.POSTAL_GEOGRAPHY_SQL),
    "archive_daily": (archive_runs.archive_daily, archive_sql.ARCHIVE_DAILY_SQL),
    "archive_daily_basic": (archive_runs.archive_daily_basic, archive_sql.ARCHIVE_DAILY_BASIC_SQL),
    "archive_daily_catalog": (archive_runs.archive_daily_catalog, archive_sql.ARCHIVE_DAILY_CATALOG_SQL),
    "archive_daily_reduced": (archive_runs.archive_daily_reduced, archive_sql.ARCHIVE_DAILY_REDUCED_SQL),
    "distinct_listeners": (archive_runs.distinct_listeners, archive_sql.DISTINCT_LISTENERS_SQL),
    "windowed_play_counts": (archive_runs.windowed_play_counts, archive_sql.WINDOWED_PLAY_COUNTS_SQL),
    "first_stream_date_table": (archive_runs.first_stream_date_table, archive_sql.FIRST_STREAM_DATE_TABLE_SQL),
    "release_cohort_first_dates": (archive_runs.release_cohort_first_dates, archive_sql.RELEASE_COHORT_FIRST_DATES_SQL),
    "age_slice": (archive_runs.age_slice, archive_sql.AGE_SLICE_SQL),
    "archive_backfill": (archive_runs.archive_backfill, archive_sql.ARCHIVE_BACKFILL_SQL),
    "archive_full_build": (archive_runs.archive_full_build, archive_sql.ARCHIVE_FULL_BUILD_SQL),
    "archive_age_copy": (archive_runs.archive_age_copy, archive_sql.ARCHIVE_AGE_COPY_SQL),
    "archive_ndjson_export": (archive_runs.archive_ndjson_export, archive_sql.ARCHIVE_NDJSON_EXPORT_SQL),
    "scan_partitions": (archive_runs.scan_partitions, archive_sql.SCAN_PARTITIONS_SQL),
    "load_summary": (archive_runs.load_summary, archive_sql.LOAD_SUMMARY_SQL),
    "last_update": (archive_runs.last_update, archive_sql.LAST_UPDATE_SQL),
    "newest_days": (archive_runs.newest_days, archive_sql.NEWEST_DAYS_SQL),
    "partition_row_counts": (archive_runs.partition_row_counts, archive_sql.PARTITION_ROW_COUNTS_SQL),
    "partition_ready": (archive_runs.partition_ready, archive_sql.PARTITION_READY_SQL),
    "delivery_ready": (archive_runs.delivery_ready, archive_sql.DELIVERY_READY_SQL),
    "file_manifest": (archive_runs.file_manifest, archive_sql.FILE_MANIFEST_SQL),
    "union_labelled": (archive_runs.union_labelled, archive_sql.UNION_LABELLED_SQL),
    "write_shard": (archive_runs.write_shard, archive_sql.WRITE_SHARD_SQL),
    "run_query": (archive_runs.run_query, archive_sql.RUN_QUERY_SQL),
    "daily_velocity_charts": (chart_runs.daily_velocity_charts, chart_sql.TRENDING_COUNTRIES_SQL),
    "table_row_counts": (archive_runs.table_row_counts, chart_sql.TABLE_ROW_COUNTS_SQL),
    "chart_ndjson_export": (chart_runs.chart_ndjson_export, chart_sql.TRENDING_COUNTRIES_SQL),
    "artist_velocity": (chart_runs.artist_velocity, chart_sql.ARTIST_VELOCITY_SQL),
    "chart_history": (chart_runs.chart_history, chart_sql.CHART_HISTORY_SQL),
    "release_performance": (chart_runs.release_performance, chart_sql.RELEASE_PERFORMANCE_SQL),
    "feed_comparison": (chart_runs.feed_comparison, chart_sql.FEED_COMPARISON_SQL),
    "listener_survival": (audience_runs.listener_survival, audience_sql.LISTENER_SURVIVAL_SQL),
    "delivery_reconciliation": (audience_runs.delivery_reconciliation, audience_sql.DELIVERY_RECONCILIATION_SQL),
    "playlist_impact": (audience_runs.playlist_impact, audience_sql.PLAYLIST_IMPACT_SQL),
    "catalogue_gaps": (audience_runs.catalogue_gaps, audience_sql.CATALOGUE_GAPS_SQL),
    "redelivery_cleanup": (audience_runs.redelivery_cleanup, audience_sql.REDELIVERY_CLEANUP_SQL),
    "rank_ties": (archive_runs.rank_ties, chart_sql.RANK_TIES_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_tiny_tables(spark, tiny, name):
    run, sql = PAIRS[name]
    assert compare_with_sql(run(spark, tiny), tiny, sql) is None


@pytest.mark.parametrize("name", ["trending_countries", "trending_regions_postal", "archive_daily", "velocity_score"])
def test_small_tables(spark, small, name):
    run, sql = PAIRS[name]
    assert compare_with_sql(run(spark, small), small, sql) is None


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_odd_rows(spark, odd, name):
    run, sql = PAIRS[name]
    assert compare_with_sql(run(spark, odd), odd, sql) is None


def test_backfills_equal_reference(spark, tiny):
    assert compare_with_sql(chart_runs.velocity_base_backfill(spark, tiny), tiny,
                            chart_sql.VELOCITY_BASE_BACKFILL_SQL) is None
    assert compare_with_sql(chart_runs.velocity_charts_backfill_postal(spark, tiny), tiny,
                            chart_sql.TRENDING_COUNTRIES_POSTAL_BACKFILL_SQL) is None
    assert compare_with_sql(chart_runs.trending_regions_backfill(spark, tiny), tiny,
                            chart_sql.TRENDING_REGIONS_BACKFILL_SQL) is None
