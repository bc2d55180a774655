-- Raw key values repeated within each feed's latest snapshot.
SELECT 'contents' AS table_name, content_id AS key_value, COUNT(*) AS occurrences FROM contents
WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents) AND content_id IS NOT NULL
GROUP BY content_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'users' AS table_name, user_id AS key_value, COUNT(*) AS occurrences FROM users
WHERE ingestion_date = (SELECT max(ingestion_date) FROM users) AND user_id IS NOT NULL
GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'viewing_logs' AS table_name, session_id AS key_value, COUNT(*) AS occurrences FROM viewing_logs
WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs) AND session_id IS NOT NULL
GROUP BY session_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'social_media_mentions' AS table_name, mention_id AS key_value, COUNT(*) AS occurrences FROM social_media_mentions
WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions) AND mention_id IS NOT NULL
GROUP BY mention_id HAVING COUNT(*) > 1
