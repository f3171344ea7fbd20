"""DuckDB reference SQL for those audience reports whose result it can state exactly."""

LISTENER_SURVIVAL_SQL = """
WITH new AS (SELECT isrc, min(stream_date) AS first_day FROM track_history GROUP BY 1 HAVING min(stream_date) >= DATE '2024-03-01'),
spans AS (
    SELECT isrc, user_id, max(p.stream_date) - min(p.stream_date) AS span,
           max(p.stream_date) <= (SELECT max(partition_date) FROM plays) - 14 AS stopped
    FROM plays p JOIN new USING (isrc) WHERE user_id IS NOT NULL AND p.stream_date >= first_day GROUP BY 1, 2),
days AS (SELECT isrc, span AS day, count(*) FILTER (stopped) AS stopped FROM spans GROUP BY 1, 2 HAVING count(*) FILTER (stopped) > 0),
risks AS (SELECT d.isrc, d.day, d.stopped, count(*) AS at_risk FROM days d JOIN spans s ON s.isrc = d.isrc AND s.span >= d.day GROUP BY 1, 2, 3)
SELECT isrc, day, at_risk, stopped, product(1 - stopped / at_risk) OVER (PARTITION BY isrc ORDER BY day) AS retention FROM risks
"""

DELIVERY_RECONCILIATION_SQL = """
WITH parts AS (SELECT string_split(path, '/') AS part, size_bytes, modified_at FROM delivered_files WHERE size_bytes > 0),
files AS (
    SELECT part[2] AS feed, try_cast(substr(part[3], 4) AS DATE) AS partition_date, count(*) AS files, sum(size_bytes) AS bytes,
           max(modified_at) AS last_delivered
    FROM parts WHERE part[1] = 'landing' AND part[2] IN ('main', 'postal') AND part[3] LIKE 'dt=____-__-__' AND len(part) > 3
      AND part[-1] NOT LIKE '\\_%' ESCAPE '\\' AND try_cast(substr(part[3], 4) AS DATE) IS NOT NULL GROUP BY 1, 2),
loads AS (SELECT 'main' AS feed, partition_date, load_datetime FROM plays UNION ALL SELECT 'postal', partition_date, load_datetime FROM postal_loads),
loaded AS (SELECT feed, partition_date, count(*) AS row_count, max(load_datetime) AS last_loaded FROM loads GROUP BY 1, 2)
SELECT feed, partition_date, coalesce(files, 0) AS files, coalesce(bytes, 0)::BIGINT AS bytes, coalesce(row_count, 0) AS row_count,
       last_delivered, last_loaded,
       CASE WHEN row_count IS NULL THEN 'not loaded' WHEN files IS NULL THEN 'no files'
            WHEN last_delivered > last_loaded + INTERVAL 1 HOUR THEN 'files waiting' ELSE 'matched' END AS status
FROM files FULL JOIN loaded USING (feed, partition_date)
"""

PLAYLIST_IMPACT_SQL = """
WITH heard AS (SELECT * FROM plays WHERE isrc IS NOT NULL AND user_id IS NOT NULL AND partner_report_datetime IS NOT NULL),
firsts AS (SELECT isrc, user_id, min(partner_report_datetime) AS first_play,
                  max(partner_report_datetime) FILTER (stream_source IS DISTINCT FROM 'others_playlist') AS last_own FROM heard GROUP BY 1, 2),
lists AS (SELECT source_uri, isrc, user_id, count(*) AS n, min(partner_report_datetime) AS first_here
          FROM heard WHERE stream_source = 'others_playlist' AND source_uri <> '' GROUP BY 1, 2, 3)
SELECT source_uri, isrc, sum(n)::BIGINT AS stream_count, count(*) AS listeners, count(*) FILTER (first_here = first_play) AS discoveries,
       count(*) FILTER (first_here = first_play AND last_own > first_play) AS returned,
       count(*) FILTER (first_here = first_play AND last_own > first_play) / nullif(count(*) FILTER (first_here = first_play), 0) AS return_rate
FROM lists JOIN firsts USING (isrc, user_id) GROUP BY 1, 2
"""

CATALOGUE_GAPS_SQL = """
WITH played AS (SELECT isrc, count(*) AS lost_streams FROM plays WHERE partition_date BETWEEN DATE '2024-04-15' AND DATE '2024-04-28' GROUP BY 1),
complete AS (SELECT DISTINCT isrc FROM track_resources WHERE formatted_title IS NOT NULL
             AND artist_id IN (SELECT artist_id FROM artist_names WHERE default_name IS NOT NULL))
SELECT DATE '2024-04-28' AS report_date, isrc, lost_streams,
       CASE WHEN NOT EXISTS (FROM track_resources r WHERE r.isrc = p.isrc) THEN 'no entry'
            WHEN NOT EXISTS (FROM track_resources r WHERE r.isrc = p.isrc AND formatted_title IS NOT NULL) THEN 'no title' ELSE 'no artist' END AS reason,
       (SELECT min(c.isrc) FROM complete c WHERE lower(trim(c.isrc, E' \\t\\r\\n')) = lower(trim(p.isrc, E' \\t\\r\\n'))) AS likely_isrc
FROM played p WHERE NOT EXISTS (FROM complete c WHERE c.isrc = p.isrc)
"""

REDELIVERY_CLEANUP_SQL = """
WITH delivered AS (SELECT * EXCLUDE (partner_report_datetime, load_datetime), load_datetime::DATE AS delivery, count(*) AS n FROM plays GROUP BY ALL)
SELECT * EXCLUDE (delivery, n), max(n) AS stream_count, sum(n)::BIGINT AS delivered_count FROM delivered GROUP BY ALL
"""
