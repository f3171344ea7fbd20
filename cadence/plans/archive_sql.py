"""Reference SQL (DuckDB dialect) for the archive and upkeep reports at their default parameters.

The distinct listener counts use ``count(DISTINCT ...) OVER (...)`` windows, which DuckDB runs
directly; the Spark plans instead reduce plays per listener and join the grains, so these queries
check that rewrite independently.
"""

from __future__ import annotations

FIRST_DATES = "SELECT isrc, min(stream_date) AS first_stream_date FROM track_history GROUP BY isrc"
COHORT_FIRST_DATES = """
SELECT isrc, min(stream_date) AS first_stream_date FROM track_history
WHERE isrc IN (SELECT isrc FROM track_products WHERE earliest_resource_release_date >= DATE '2015-09-01')
GROUP BY isrc"""
LOAD_TIME = "TIMESTAMP '2024-05-01 00:00:00'"
SPLIT_SOURCE = """CASE WHEN stream_source = 'others_playlist' AND source_uri != '' THEN 'playlist'
                   WHEN stream_source = 'others_playlist' AND source_uri = '' THEN 'undeveloped_playlist'
                   ELSE stream_source END"""
LF = "engagement_style = 'Lean Forward'"


def archive_sql(day_filter: str, with_day: bool = True, with_partition: bool = False,
                first_dates: str = FIRST_DATES, extra_filter: str = "TRUE", plays: str = "plays",
                load_time: str = LOAD_TIME, horizon: int = 365) -> str:
    """The archive of the plays matching ``day_filter`` (exact distinct listeners via windows).

    ``plays`` may be a subquery selecting the feed rows to use; ``load_time`` an expression that
    may refer to ``partition_date`` when ``with_partition`` is set.
    """
    pd_col = "partition_date, " if with_partition else ""
    pd_key = "partition_date, " if with_partition else ""
    day_users = ", max(users_isrc_day) AS users_isrc_day" if with_day else ""
    return f"""
WITH fsd AS ({first_dates}),
p AS (
  SELECT p.*, {SPLIT_SOURCE} AS src, f.first_stream_date,
         datediff('day', f.first_stream_date, p.stream_date) AS age
  FROM {plays} p JOIN fsd f ON p.isrc = f.isrc
  WHERE {day_filter} AND datediff('day', f.first_stream_date, p.stream_date) <= {horizon}
),
w AS (
  SELECT *,
    count(DISTINCT user_id) OVER (PARTITION BY {pd_key}isrc, stream_date, src) AS users_isrc_day_sos,
    count(DISTINCT user_id) OVER (PARTITION BY {pd_key}isrc, stream_date) AS users_isrc_day,
    count(DISTINCT CASE WHEN {LF} THEN user_id END) OVER (PARTITION BY {pd_key}isrc, stream_date) AS users_isrc_day_lf
  FROM p
),
a AS (
SELECT {pd_col}isrc, first_stream_date, stream_date, CAST(age AS BIGINT) AS day_since_first_stream,
       user_country_code, min(user_country_name) AS user_country_name, src AS stream_source,
       count(*) AS stream_count,
       count(CASE WHEN {LF} THEN 1 END) AS lean_forward_stream_count,
       count(*) - count(CASE WHEN {LF} THEN 1 END) AS lean_back_stream_count,
       count(DISTINCT user_id) AS users,
       max(users_isrc_day_sos) AS users_isrc_day_sos,
       max(users_isrc_day_lf) AS users_isrc_day_lf{day_users},
       {load_time} AS load_datetime
FROM w GROUP BY {pd_key}isrc, first_stream_date, stream_date, age, user_country_code, src
)
SELECT * FROM a WHERE {extra_filter}"""


ONE_DAY = "p.partition_date = DATE '2024-04-15'"
BACKFILL_RANGE = "p.partition_date >= DATE '2013-09-01' AND p.partition_date < DATE '2024-04-30'"

ARCHIVE_DAILY_SQL = archive_sql(ONE_DAY)
ARCHIVE_DAILY_REDUCED_SQL = archive_sql(ONE_DAY, with_day=False)
ARCHIVE_NDJSON_EXPORT_SQL = ARCHIVE_DAILY_SQL
ARCHIVE_BACKFILL_SQL = archive_sql(BACKFILL_RANGE, with_partition=True)
ARCHIVE_FULL_BUILD_SQL = archive_sql(BACKFILL_RANGE, with_partition=True, first_dates=COHORT_FIRST_DATES)
ARCHIVE_AGE_COPY_SQL = archive_sql("TRUE", with_partition=True,
                                   extra_filter="day_since_first_stream BETWEEN 0 AND 365")
AGE_SLICE_SQL = archive_sql("TRUE", with_partition=True, extra_filter="day_since_first_stream = 30")


def _basic(split: bool, catalog: bool) -> str:
    src = f"{SPLIT_SOURCE}" if split else "stream_source"
    entry_cols = "e.artist_id, e.resource_rollup_id, " if catalog else ""
    entry_join = ("JOIN (SELECT DISTINCT isrc, artist_id, resource_rollup_id FROM track_resources) e "
                  "ON p.isrc = e.isrc") if catalog else ""
    return f"""
WITH fsd AS ({FIRST_DATES})
SELECT p.isrc, f.first_stream_date, p.stream_date,
       CAST(datediff('day', f.first_stream_date, p.stream_date) AS BIGINT) AS day_since_first_stream,
       p.user_country_code, p.user_country_name, {src} AS stream_source, {entry_cols}
       count(p.user_id) AS total_stream_count,
       count(CASE WHEN engagement_style = 'Lean Back' THEN 1 END) AS lean_back_stream_count,
       count(CASE WHEN {LF} THEN 1 END) AS lean_forward_stream_count,
       {LOAD_TIME} AS load_datetime
FROM plays p JOIN fsd f ON p.isrc = f.isrc {entry_join}
WHERE {ONE_DAY} AND datediff('day', f.first_stream_date, p.stream_date) <= 365
GROUP BY ALL"""


ARCHIVE_DAILY_BASIC_SQL = _basic(split=False, catalog=False)
ARCHIVE_DAILY_CATALOG_SQL = _basic(split=True, catalog=True)

DISTINCT_LISTENERS_SQL = f"""
WITH p AS (SELECT *, {SPLIT_SOURCE} AS src FROM plays),
w AS (
  SELECT *,
    count(DISTINCT user_id) OVER (PARTITION BY partition_date, isrc, stream_date, src) AS users_isrc_day_sos,
    count(DISTINCT user_id) OVER (PARTITION BY partition_date, isrc, stream_date) AS users_isrc_day,
    count(DISTINCT CASE WHEN {LF} THEN user_id END)
      OVER (PARTITION BY partition_date, isrc, stream_date) AS users_isrc_day_lf
  FROM p
)
SELECT partition_date, isrc, stream_date, user_country_code, src AS stream_source,
       count(DISTINCT user_id) AS users, max(users_isrc_day_sos) AS users_isrc_day_sos,
       max(users_isrc_day_lf) AS users_isrc_day_lf, max(users_isrc_day) AS users_isrc_day
FROM w GROUP BY partition_date, isrc, stream_date, user_country_code, src"""

WINDOWED_PLAY_COUNTS_SQL = f"""
SELECT partition_date, isrc, stream_date, user_country_code, {SPLIT_SOURCE} AS stream_source,
       count(*) AS stream_count, count(CASE WHEN {LF} THEN 1 END) AS lean_forward_stream_count,
       count(*) - count(CASE WHEN {LF} THEN 1 END) AS lean_back_stream_count
FROM plays GROUP BY ALL"""

FIRST_STREAM_DATE_TABLE_SQL = FIRST_DATES
RELEASE_COHORT_FIRST_DATES_SQL = COHORT_FIRST_DATES

SCAN_PARTITIONS_SQL = "SELECT * FROM plays WHERE partition_date BETWEEN DATE '2024-04-01' AND DATE '2024-04-07'"
WRITE_SHARD_SQL = "SELECT * FROM plays WHERE partition_date = DATE '2024-04-15'"
LOAD_SUMMARY_SQL = ("SELECT partition_date, max(load_datetime) AS max_load_datetime, count(*) AS record_count "
                    "FROM plays GROUP BY partition_date")
LAST_UPDATE_SQL = "SELECT coalesce(max(load_datetime), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_update FROM plays"
NEWEST_DAYS_SQL = ("SELECT partition_date, count(*) AS record_count FROM plays GROUP BY partition_date "
                   "ORDER BY partition_date DESC LIMIT 1000")
PARTITION_ROW_COUNTS_SQL = ("SELECT partition_date, count(*) AS row_count FROM plays "
                            "WHERE partition_date >= DATE '2024-03-01' GROUP BY partition_date ORDER BY partition_date")
PARTITION_READY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS partition_date
  FROM generate_series(DATE '2024-02-25', DATE '2024-05-05', INTERVAL 1 DAY) AS t(d)
),
c AS (SELECT partition_date, count(*) AS row_count FROM plays GROUP BY partition_date)
SELECT days.partition_date, coalesce(c.row_count, 0) AS row_count, coalesce(c.row_count, 0) > 0 AS ready
FROM days LEFT JOIN c USING (partition_date) ORDER BY days.partition_date"""
DELIVERY_READY_SQL = """
WITH f AS (SELECT regexp_extract(path, '^(.*?dt=\\d{4}-\\d{2}-\\d{2}/)', 1) AS prefix FROM delivered_files)
SELECT prefix, count(*) AS files, count(*) > 20 AS ready FROM f WHERE prefix != '' GROUP BY prefix"""
FILE_MANIFEST_SQL = """
SELECT path, size_bytes, modified_at FROM delivered_files
WHERE starts_with(path, 'landing/main/') AND modified_at > TIMESTAMPTZ '2024-04-01 00:00:00+00'"""
UNION_LABELLED_SQL = """
SELECT 'main' AS feed, partition_date, count(*) AS row_count FROM plays GROUP BY partition_date
UNION ALL
SELECT 'postal' AS feed, partition_date, count(*) AS row_count FROM plays_postal GROUP BY partition_date"""
RUN_QUERY_SQL = """
SELECT user_country_code, stream_source, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays WHERE partition_date = DATE '2024-04-15' GROUP BY user_country_code, stream_source"""
