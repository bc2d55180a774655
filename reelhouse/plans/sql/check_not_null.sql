-- NULL counts per column of each feed's latest snapshot.
SELECT table_name, column_name, failures, failures = 0 AS passed FROM (
SELECT 'contents' AS table_name, 'content_id' AS column_name, count_if(content_id IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'title' AS column_name, count_if(title IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'series_name' AS column_name, count_if(series_name IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'season_number' AS column_name, count_if(season_number IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'episode_number' AS column_name, count_if(episode_number IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'genre' AS column_name, count_if(genre IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'target_age_group' AS column_name, count_if(target_age_group IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'production_type' AS column_name, count_if(production_type IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'release_date' AS column_name, count_if(release_date IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'duration_minutes' AS column_name, count_if(duration_minutes IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'contents' AS table_name, 'production_cost_euros' AS column_name, count_if(production_cost_euros IS NULL) AS failures
FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)
UNION ALL
SELECT 'users' AS table_name, 'user_id' AS column_name, count_if(user_id IS NULL) AS failures
FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)
UNION ALL
SELECT 'users' AS table_name, 'registration_date' AS column_name, count_if(registration_date IS NULL) AS failures
FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)
UNION ALL
SELECT 'users' AS table_name, 'country' AS column_name, count_if(country IS NULL) AS failures
FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)
UNION ALL
SELECT 'users' AS table_name, 'age' AS column_name, count_if(age IS NULL) AS failures
FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)
UNION ALL
SELECT 'users' AS table_name, 'subscription_type' AS column_name, count_if(subscription_type IS NULL) AS failures
FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'session_id' AS column_name, count_if(session_id IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'user_id' AS column_name, count_if(user_id IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'content_id' AS column_name, count_if(content_id IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'start_timestamp' AS column_name, count_if(start_timestamp IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'end_timestamp' AS column_name, count_if(end_timestamp IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'watch_duration_seconds' AS column_name, count_if(watch_duration_seconds IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'device_type' AS column_name, count_if(device_type IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'viewing_logs' AS table_name, 'os' AS column_name, count_if(os IS NULL) AS failures
FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'mention_id' AS column_name, count_if(mention_id IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'content_id' AS column_name, count_if(content_id IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'content_title_mentioned' AS column_name, count_if(content_title_mentioned IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'platform' AS column_name, count_if(platform IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'author_id' AS column_name, count_if(author_id IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'mention_text' AS column_name, count_if(mention_text IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'likes_count' AS column_name, count_if(likes_count IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'shares_count' AS column_name, count_if(shares_count IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
UNION ALL
SELECT 'social_media_mentions' AS table_name, 'publication_timestamp' AS column_name, count_if(publication_timestamp IS NULL) AS failures
FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
) u
