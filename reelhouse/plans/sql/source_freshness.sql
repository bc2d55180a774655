-- Latest snapshot, its age at 2026-12-01, staleness and row count per feed.
SELECT source, latest_snapshot, CAST(date_diff('day', latest_snapshot, DATE '2026-12-01') AS BIGINT) AS age_days,
       date_diff('day', latest_snapshot, DATE '2026-12-01') > 1 AS stale, latest_rows
FROM (
SELECT 'contents' AS source, max(ingestion_date) AS latest_snapshot, count_if(ingestion_date = (SELECT max(ingestion_date) FROM contents)) AS latest_rows FROM contents
UNION ALL
SELECT 'users' AS source, max(ingestion_date) AS latest_snapshot, count_if(ingestion_date = (SELECT max(ingestion_date) FROM users)) AS latest_rows FROM users
UNION ALL
SELECT 'viewing_logs' AS source, max(ingestion_date) AS latest_snapshot, count_if(ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)) AS latest_rows FROM viewing_logs
UNION ALL
SELECT 'social_media_mentions' AS source, max(ingestion_date) AS latest_snapshot, count_if(ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)) AS latest_rows FROM social_media_mentions
) s
