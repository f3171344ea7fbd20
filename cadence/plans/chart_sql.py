"""Reference SQL (DuckDB dialect) for the velocity reports at their default parameters.

Written straight from the report definitions, with plain window functions, so that they check the
Spark plans' rewrites (rollup by explode, ranks over distinct values, moments by join). Tables are
addressed by their input names. DuckDB's ``concat`` skips NULL, so ``||`` is used; its integer
``sum`` is widened, so sums are cast back to BIGINT; its ``count_if`` of only NULLs is NULL, so
conditional counts are written as ``count(CASE ...)``.
"""

from __future__ import annotations

import datetime as dt

REPORT_DATE = dt.date(2024, 4, 28)

MAIN_CHART_SOURCES = ("collection", "other", "artist", "album", "search", "playlist", "undeveloped_playlist")
POSTAL_CHART_SOURCES = ("collection", "other", "radio", "album", "search", "playlist", "undeveloped_playlist")
# Countries whose own subdivisions make a main-feed region chart, besides US media markets.
REGION_COUNTRIES = "'AR','AU','BE','BR','DE','DK','ES','FI','FR','GB','IT','MX','NL','NO','SE'"


def _d(x: dt.date) -> str:
    return f"DATE '{x.isoformat()}'"


def _dates(first: dt.date, last: dt.date) -> str:
    """A CTE body listing every report date from ``first`` to ``last`` inclusive."""
    return (f"SELECT CAST(d AS DATE) AS report_date FROM generate_series({_d(first)}, {_d(last)}, "
            f"INTERVAL 1 DAY) AS t(d)")


def _windowed(table: str, first: dt.date, last: dt.date) -> str:
    """Rows of ``table`` joined to each report date whose fourteen days hold them, with the week."""
    return f"""
dates AS ({_dates(first, last)}),
p AS (
  SELECT dates.report_date, x.*,
         CASE WHEN x.partition_date <= dates.report_date - 7 THEN 'LW' ELSE 'TW' END AS week
  FROM {table} x JOIN dates
    ON x.partition_date BETWEEN dates.report_date - 13 AND dates.report_date
)"""


MAIN_COUNTS = """
    count(*) AS streams,
    count(CASE WHEN stream_source = 'collection' THEN 1 END) AS streams_collection,
    count(CASE WHEN stream_source = 'other' THEN 1 END) AS streams_other,
    count(CASE WHEN stream_source = 'artist' THEN 1 END) AS streams_artist,
    count(CASE WHEN stream_source = 'album' THEN 1 END) AS streams_album,
    count(CASE WHEN stream_source = 'search' THEN 1 END) AS streams_search,
    count(CASE WHEN stream_source = 'others_playlist' AND source_uri != '' THEN 1 END) AS streams_playlist,
    count(CASE WHEN stream_source = 'others_playlist' AND source_uri = '' THEN 1 END) AS streams_undeveloped_playlist"""

POSTAL_COUNTS = """
    count(*) AS streams,
    count(CASE WHEN stream_source = 'collection' THEN 1 END) AS streams_collection,
    count(CASE WHEN stream_source = 'other' THEN 1 END) AS streams_other,
    count(CASE WHEN stream_source = 'album' THEN 1 END) AS streams_album,
    count(CASE WHEN stream_source = 'search' THEN 1 END) AS streams_search,
    count(CASE WHEN stream_source = 'playlist' THEN 1 END) AS streams_playlist,
    count(CASE WHEN stream_source = 'others_playlist' THEN 1 END) AS streams_undeveloped_playlist,
    count(CASE WHEN stream_source = 'radio' THEN 1 END) AS streams_radio"""

CATALOGUE_CTES = """
cat AS (
  SELECT isrc, artist_id, resource_rollup_id, min(formatted_title) AS track_title
  FROM track_resources GROUP BY isrc, artist_id, resource_rollup_id
),
nm AS (SELECT DISTINCT artist_id, default_name FROM artist_names)"""


def market_rollup_ctes(first: dt.date = REPORT_DATE, last: dt.date = REPORT_DATE) -> str:
    return f"""{_windowed("plays", first, last)},
m AS (
  SELECT report_date, user_country_code AS country_code, user_country_name AS country_name,
         user_dma_number || user_region_code AS region_dma_code, user_dma_name AS dma_name,
         isrc, week, stream_source, source_uri FROM p
  UNION ALL
  SELECT report_date, 'XX', 'Global', '', '', isrc, week, stream_source, source_uri FROM p
  UNION ALL
  SELECT report_date, 'EX-US', 'Global Ex-U.S.', '', '', isrc, week, stream_source, source_uri FROM p
  WHERE user_country_code != 'US'
),
c AS (
  SELECT report_date, country_code, country_name, region_dma_code, dma_name, isrc, week,
  {MAIN_COUNTS}
  FROM m GROUP BY report_date, country_code, country_name, region_dma_code, dma_name, isrc, week
)"""


def postal_rollup_ctes(first: dt.date = REPORT_DATE, last: dt.date = REPORT_DATE) -> str:
    return f"""{_windowed("plays_postal", first, last)},
pc AS (
  SELECT iso, postcode, min(iso2) AS iso2 FROM postcode_regions
  WHERE postcode != '' AND iso2 != '' GROUP BY iso, postcode
),
m AS (
  SELECT p.report_date, p.user_country_code AS country_code, p.user_country_name AS country_name,
         coalesce(z.dma_id, '') || coalesce(pc.iso2, '') AS region_dma_code,
         coalesce(z.dma_name, '') AS dma_name, p.isrc, p.week, p.stream_source
  FROM p
  LEFT JOIN pc ON p.user_country_code = pc.iso AND p.user_postal_code = pc.postcode
  LEFT JOIN zip_dma z ON p.user_country_code = z.country_code AND p.user_postal_code = z.zip_code
  UNION ALL
  SELECT report_date, 'XX', 'Global', '', '', isrc, week, stream_source FROM p
  UNION ALL
  SELECT report_date, 'EX-US', 'Global Ex-U.S.', '', '', isrc, week, stream_source FROM p
  WHERE user_country_code != 'US'
),
c AS (
  SELECT report_date, country_code, country_name, region_dma_code, dma_name, isrc, week,
  {POSTAL_COUNTS}
  FROM m GROUP BY report_date, country_code, country_name, region_dma_code, dma_name, isrc, week
)"""


def _base_select(measures: str) -> str:
    return f"""
base AS (
  SELECT c.report_date, cat.artist_id, cat.resource_rollup_id, nm.default_name AS track_artist,
         cat.track_title, c.country_code, c.country_name, c.region_dma_code, c.dma_name, c.isrc, c.week,
         {measures}
  FROM c LEFT JOIN cat ON c.isrc = cat.isrc LEFT JOIN nm ON nm.artist_id = cat.artist_id
  WHERE nm.default_name IS NOT NULL AND cat.track_title IS NOT NULL
)"""


MAIN_BASE_MEASURES = ("c.streams, c.streams_collection, c.streams_playlist, c.streams_undeveloped_playlist, "
                      "c.streams_other, c.streams_artist, c.streams_album, c.streams_search")
POSTAL_BASE_MEASURES = ("c.streams, c.streams_collection, c.streams_playlist, c.streams_undeveloped_playlist, "
                        "c.streams_other, c.streams_album, c.streams_search, c.streams_radio")


def main_base_ctes(first: dt.date = REPORT_DATE, last: dt.date = REPORT_DATE) -> str:
    return f"WITH {market_rollup_ctes(first, last)},{CATALOGUE_CTES},{_base_select(MAIN_BASE_MEASURES)}"


def postal_base_ctes(first: dt.date = REPORT_DATE, last: dt.date = REPORT_DATE) -> str:
    return f"WITH {postal_rollup_ctes(first, last)},{CATALOGUE_CTES},{_base_select(POSTAL_BASE_MEASURES)}"


def _chart(base_ctes: str, sources: tuple[str, ...], regions: bool, base_filter: str = "TRUE",
           top_k: int = 2000, cap: int = 5000) -> str:
    keys = "report_date, isrc, artist_id, resource_rollup_id, track_artist, track_title, country_code, country_name"
    if regions:
        keys += ", region_dma_code, dma_name"
    market = "report_date, country_code, region_dma_code" if regions else "report_date, country_code"
    measures = ["streams"] + [f"streams_{s}" for s in sources]
    sums = ",\n    ".join(
        f"CAST(sum(CASE WHEN week = 'TW' THEN {m} END) AS BIGINT) AS {m}_tw, "
        f"CAST(sum(CASE WHEN week = 'LW' THEN {m} END) AS BIGINT) AS {m}_lw"
        for m in measures
    )
    per_source = ",\n  ".join(
        f"streams_{s}_tw, streams_{s}_lw, streams_{s}_tw - streams_{s}_lw AS streams_{s}_change, "
        f"CASE WHEN streams_tw - streams_lw != 0 THEN (streams_{s}_tw - streams_{s}_lw) / (streams_tw - streams_lw) END "
        f"AS streams_{s}_change_perc"
        for s in sources
    )
    return f"""{base_ctes},
e AS (
  SELECT {keys},
    {sums}
  FROM base WHERE {base_filter} GROUP BY {keys}
),
r AS (
  SELECT *,
    rank() OVER (PARTITION BY {market} ORDER BY streams_tw DESC NULLS LAST) AS rank_tw_all,
    rank() OVER (PARTITION BY {market} ORDER BY streams_lw DESC NULLS LAST) AS rank_lw_all
  FROM e
),
t AS (SELECT *, asinh(least(rank_lw_all, {cap}) - least(rank_tw_all, {cap})) AS transformed_diff FROM r),
s AS (
  SELECT *,
    avg(transformed_diff) OVER (PARTITION BY {market}) AS mean_diff,
    stddev_samp(transformed_diff) OVER (PARTITION BY {market}) AS std_diff,
    asinh(least(rank_tw_all, rank_lw_all)) AS divider
  FROM t
),
z AS (
  SELECT *, CASE WHEN std_diff != 0 THEN ((transformed_diff - mean_diff) / std_diff) / divider END AS raw
  FROM s
)
SELECT {keys},
  streams_tw, streams_lw, streams_tw - streams_lw AS streams_change,
  {per_source},
  CASE WHEN streams_tw != 0 THEN streams_collection_tw / streams_tw END AS collection_perc,
  CASE WHEN streams_tw != 0 THEN streams_playlist_tw / streams_tw END AS playlist_perc,
  rank_tw_all AS rank_tw,
  CASE WHEN streams_lw IS NULL THEN NULL ELSE rank_lw_all END AS rank_lw,
  CASE WHEN streams_lw IS NULL THEN NULL ELSE rank_lw_all - rank_tw_all END AS rank_change,
  CASE WHEN raw > 0 AND (streams_tw < streams_lw OR rank_tw_all > rank_lw_all) THEN 0 ELSE raw END AS rank_adj_score
FROM z WHERE rank_tw_all <= {top_k}
"""


MAIN_REGION_FILTER = (
    "region_dma_code IS NOT NULL AND region_dma_code != '' AND ("
    "(country_code = 'US' AND regexp_matches(region_dma_code, '^[0-9]')) OR "
    f"(country_code IN ({REGION_COUNTRIES}) AND substr(region_dma_code, 1, 2) = country_code))"
)
POSTAL_REGION_FILTER = "region_dma_code IS NOT NULL AND region_dma_code != ''"

MARKET_ROLLUP_SQL = f"""WITH {market_rollup_ctes()}
SELECT report_date, country_code, country_name, region_dma_code, dma_name, isrc, week, streams,
       streams_collection, streams_other, streams_artist, streams_album, streams_search, streams_playlist,
       streams_undeveloped_playlist
FROM c"""

VELOCITY_BASE_SQL = f"{main_base_ctes()}\nSELECT * FROM base"
VELOCITY_BASE_POSTAL_SQL = f"{postal_base_ctes()}\nSELECT * FROM base"
VALID_REGIONS_SQL = f"{main_base_ctes()}\nSELECT * FROM base WHERE {MAIN_REGION_FILTER}"
TRENDING_COUNTRIES_SQL = _chart(main_base_ctes(), MAIN_CHART_SOURCES, regions=False)
TRENDING_REGIONS_SQL = _chart(main_base_ctes(), MAIN_CHART_SOURCES, regions=True, base_filter=MAIN_REGION_FILTER)
TRENDING_COUNTRIES_POSTAL_SQL = _chart(postal_base_ctes(), POSTAL_CHART_SOURCES, regions=False)
TRENDING_REGIONS_POSTAL_SQL = _chart(postal_base_ctes(), POSTAL_CHART_SOURCES, regions=True,
                                     base_filter=POSTAL_REGION_FILTER)

VELOCITY_SCORE_SQL = f"""{main_base_ctes()},
e AS (
  SELECT report_date, country_code, country_name, isrc, artist_id, resource_rollup_id, track_artist, track_title,
    CAST(sum(CASE WHEN week = 'TW' THEN streams END) AS BIGINT) AS streams_tw,
    CAST(sum(CASE WHEN week = 'LW' THEN streams END) AS BIGINT) AS streams_lw
  FROM base GROUP BY ALL
),
r AS (
  SELECT *,
    rank() OVER (PARTITION BY report_date, country_code ORDER BY streams_tw DESC NULLS LAST) AS rank_tw,
    rank() OVER (PARTITION BY report_date, country_code ORDER BY streams_lw DESC NULLS LAST) AS rank_lw
  FROM e
),
t AS (SELECT *, asinh(least(rank_lw, 5000) - least(rank_tw, 5000)) AS transformed_diff FROM r),
s AS (
  SELECT *, avg(transformed_diff) OVER (PARTITION BY report_date, country_code) AS mean_diff,
         stddev_samp(transformed_diff) OVER (PARTITION BY report_date, country_code) AS std_diff,
         asinh(least(rank_tw, rank_lw)) AS divider
  FROM t
),
z AS (
  SELECT *, CASE WHEN std_diff != 0 THEN ((transformed_diff - mean_diff) / std_diff) / divider END AS raw FROM s
)
SELECT report_date, country_code, country_name, isrc, artist_id, resource_rollup_id, track_artist, track_title,
       streams_tw, streams_lw, rank_tw, rank_lw, transformed_diff,
       CASE WHEN raw > 0 AND (streams_tw < streams_lw OR rank_tw > rank_lw) THEN 0 ELSE raw END AS rank_adj_score
FROM z"""

MARKET_RANK_SQL = f"""{main_base_ctes()},
e AS (
  SELECT report_date, country_code, isrc, artist_id, resource_rollup_id, track_artist, track_title, country_name,
    CAST(sum(CASE WHEN week = 'TW' THEN streams END) AS BIGINT) AS streams_tw,
    CAST(sum(CASE WHEN week = 'LW' THEN streams END) AS BIGINT) AS streams_lw
  FROM base GROUP BY ALL
)
SELECT *,
  rank() OVER (PARTITION BY report_date, country_code ORDER BY streams_tw DESC NULLS LAST) AS rank_tw,
  rank() OVER (PARTITION BY report_date, country_code ORDER BY streams_lw DESC NULLS LAST) AS rank_lw
FROM e"""

DAILY_SOURCE_COUNTS_SQL = f"""
SELECT partition_date, isrc, user_country_code, {MAIN_COUNTS}
FROM plays GROUP BY partition_date, isrc, user_country_code"""

DAILY_SOURCE_COUNTS_POSTAL_SQL = f"""
SELECT partition_date, isrc, user_country_code, user_postal_code, {POSTAL_COUNTS}
FROM plays_postal GROUP BY partition_date, isrc, user_country_code, user_postal_code"""

CATALOGUE_ENTRIES_SQL = f"""WITH {CATALOGUE_CTES}
SELECT cat.isrc, cat.artist_id, cat.resource_rollup_id, cat.track_title, nm.default_name AS track_artist
FROM cat LEFT JOIN nm ON nm.artist_id = cat.artist_id"""

POSTAL_GEOGRAPHY_SQL = """
WITH pc AS (
  SELECT iso, postcode, min(iso2) AS iso2 FROM postcode_regions
  WHERE postcode != '' AND iso2 != '' GROUP BY iso, postcode
)
SELECT p.partition_date, p.isrc, p.user_country_code, p.user_country_name,
       coalesce(z.dma_id, '') || coalesce(pc.iso2, '') AS region_dma_code,
       coalesce(z.dma_name, '') AS dma_name, count(*) AS streams
FROM plays_postal p
LEFT JOIN pc ON p.user_country_code = pc.iso AND p.user_postal_code = pc.postcode
LEFT JOIN zip_dma z ON p.user_country_code = z.country_code AND p.user_postal_code = z.zip_code
GROUP BY ALL"""

BACKFILL_FIRST, BACKFILL_LAST = dt.date(2024, 3, 14), dt.date(2024, 4, 29)
VELOCITY_BASE_BACKFILL_SQL = f"{main_base_ctes(BACKFILL_FIRST, BACKFILL_LAST)}\nSELECT * FROM base"
TRENDING_COUNTRIES_BACKFILL_SQL = _chart(main_base_ctes(BACKFILL_FIRST, BACKFILL_LAST), MAIN_CHART_SOURCES,
                                         regions=False)
TRENDING_REGIONS_BACKFILL_SQL = _chart(main_base_ctes(BACKFILL_FIRST, BACKFILL_LAST), MAIN_CHART_SOURCES,
                                       regions=True, base_filter=MAIN_REGION_FILTER)

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'velocity_base' AS table_name, count(*) AS row_count FROM ({VELOCITY_BASE_SQL})
UNION ALL SELECT 'trending_regions', count(*) FROM ({TRENDING_REGIONS_SQL})
UNION ALL SELECT 'trending_countries', count(*) FROM ({TRENDING_COUNTRIES_SQL})"""

RANK_TIES_SQL = f"""
SELECT country_code, rank_lw, streams_lw, count(*) AS entries FROM ({TRENDING_COUNTRIES_SQL})
GROUP BY country_code, rank_lw, streams_lw HAVING count(*) > 1"""

TRENDING_COUNTRIES_POSTAL_BACKFILL_SQL = _chart(postal_base_ctes(BACKFILL_FIRST, BACKFILL_LAST), POSTAL_CHART_SOURCES,
                                                regions=False)

ARTIST_VELOCITY_SQL = f"""{main_base_ctes()},
once AS (
  SELECT DISTINCT report_date, country_code, country_name, region_dma_code, dma_name, isrc, week, artist_id, streams
  FROM base
),
e AS (
  SELECT report_date, country_code, min(country_name) AS country_name, artist_id,
    CAST(sum(CASE WHEN week = 'TW' THEN streams END) AS BIGINT) AS streams_tw,
    CAST(sum(CASE WHEN week = 'LW' THEN streams END) AS BIGINT) AS streams_lw
  FROM once GROUP BY report_date, country_code, artist_id
),
r AS (
  SELECT *,
    rank() OVER (PARTITION BY country_code ORDER BY streams_tw DESC NULLS LAST) AS tw,
    rank() OVER (PARTITION BY country_code ORDER BY streams_lw DESC NULLS LAST) AS lw
  FROM e
),
t AS (SELECT *, asinh(least(lw, 5000) - least(tw, 5000)) AS move FROM r),
z AS (
  SELECT *, stddev_samp(move) OVER (PARTITION BY country_code) AS spread,
    CASE WHEN spread != 0 THEN (move - avg(move) OVER (PARTITION BY country_code)) / spread / asinh(least(tw, lw)) END AS raw
  FROM t
)
SELECT report_date, country_code, country_name, artist_id,
  (SELECT min(default_name) FROM artist_names n WHERE n.artist_id = z.artist_id) AS track_artist,
  streams_tw, streams_lw, streams_tw - streams_lw AS streams_change, tw AS rank_tw,
  CASE WHEN streams_lw IS NOT NULL THEN lw END AS rank_lw,
  CASE WHEN streams_lw IS NOT NULL THEN lw - tw END AS rank_change,
  CASE WHEN raw > 0 AND (streams_tw < streams_lw OR tw > lw) THEN 0 ELSE raw END AS rank_adj_score
FROM z"""

CHART_HISTORY_SQL = f"""
WITH charted AS (
  SELECT country_code, isrc, report_date, min(rank_tw) AS rank, min((track_title, track_artist)) AS shown
  FROM ({TRENDING_COUNTRIES_BACKFILL_SQL}) WHERE streams_tw IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT *, report_date - CAST(row_number() OVER (PARTITION BY country_code, isrc ORDER BY report_date) AS INT) AS run
  FROM charted
),
lengths AS (SELECT *, count(*) OVER (PARTITION BY country_code, isrc, run) AS run_days FROM placed)
SELECT country_code, isrc, min(shown)[1] AS track_title, min(shown)[2] AS track_artist,
  min(report_date) AS first_charted, max(report_date) AS last_charted, count(*) AS days_charted,
  max(run_days) AS longest_run, min(rank) AS peak_rank, min((rank, report_date))[2] AS peak_date
FROM lengths GROUP BY country_code, isrc"""

RELEASE_PERFORMANCE_SQL = """
WITH f AS (
  SELECT isrc, min(stream_date) AS first_stream_date FROM track_history GROUP BY isrc
  HAVING min(stream_date) >= DATE '2024-03-01'
),
windows AS (SELECT unnest([7, 28]) AS n),
per_user AS (
  SELECT p.isrc, n, user_id, count(*) AS streams, count(DISTINCT p.stream_date) AS days
  FROM plays p JOIN f USING (isrc) JOIN windows
    ON p.stream_date BETWEEN first_stream_date AND first_stream_date + CAST(n - 1 AS INT)
  GROUP BY ALL
),
totals AS (
  SELECT isrc, n, CAST(sum(streams) AS BIGINT) AS streams, count(user_id) AS listeners,
    count(CASE WHEN days > 1 THEN user_id END) AS returning_listeners
  FROM per_user GROUP BY ALL
),
filled AS (
  SELECT f.isrc, first_stream_date, windows.n,
    first_stream_date + CAST(windows.n - 1 AS INT) <= (SELECT max(partition_date) FROM plays) AS done,
    coalesce(streams, 0) AS s, coalesce(listeners, 0) AS l, coalesce(returning_listeners, 0) AS r
  FROM f CROSS JOIN windows LEFT JOIN totals ON totals.isrc = f.isrc AND totals.n = windows.n
)
SELECT isrc, first_stream_date,
  max(CASE WHEN done AND n = 7 THEN s END) AS streams_7, max(CASE WHEN done AND n = 7 THEN l END) AS listeners_7,
  max(CASE WHEN done AND n = 7 THEN r END) AS returning_listeners_7,
  max(CASE WHEN done AND n = 28 THEN s END) AS streams_28, max(CASE WHEN done AND n = 28 THEN l END) AS listeners_28,
  max(CASE WHEN done AND n = 28 THEN r END) AS returning_listeners_28
FROM filled GROUP BY isrc, first_stream_date"""

FEED_COMPARISON_SQL = f"""
WITH week AS (
  SELECT 'main' AS feed, user_country_code AS cc, isrc FROM plays
  WHERE isrc IS NOT NULL AND partition_date BETWEEN {_d(REPORT_DATE)} - 6 AND {_d(REPORT_DATE)}
  UNION ALL
  SELECT 'postal', user_country_code, isrc FROM plays_postal
  WHERE isrc IS NOT NULL AND partition_date BETWEEN {_d(REPORT_DATE)} - 6 AND {_d(REPORT_DATE)}
),
m AS (
  SELECT feed, cc, isrc FROM week UNION ALL SELECT feed, 'XX', isrc FROM week
  UNION ALL SELECT feed, 'EX-US', isrc FROM week WHERE cc != 'US'
),
e AS (
  SELECT cc, isrc, count(CASE WHEN feed = 'main' THEN 1 END) AS a, count(CASE WHEN feed = 'postal' THEN 1 END) AS b
  FROM m GROUP BY cc, isrc
),
r AS (
  SELECT *, CASE WHEN a > 0 THEN rank() OVER (PARTITION BY cc ORDER BY a DESC) END AS ra,
    CASE WHEN b > 0 THEN rank() OVER (PARTITION BY cc ORDER BY b DESC) END AS rb,
    sum(a) OVER (PARTITION BY cc) AS all_a, sum(b) OVER (PARTITION BY cc) AS all_b
  FROM e
)
SELECT {_d(REPORT_DATE)} AS report_date, cc AS country_code, isrc, a AS streams_main, b AS streams_postal,
  ra AS rank_main, rb AS rank_postal, rb - ra AS rank_gap,
  CASE WHEN all_a > 0 THEN a / all_a END AS share_main, CASE WHEN all_b > 0 THEN b / all_b END AS share_postal
FROM r"""
