-- Latest-snapshot rows that cleaning rejects or supersedes, with the reason.
SELECT 'contents' AS source, content_id AS record_key, CASE WHEN content_id IS NULL THEN 'missing_required'  END AS reason FROM (SELECT * FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)) l WHERE NOT coalesce((content_id IS NOT NULL), false)
UNION ALL
SELECT 'contents', record_key, 'superseded' FROM (
    SELECT record_key, row_number() OVER (PARTITION BY content_id ORDER BY release_date DESC NULLS LAST, title ASC NULLS FIRST, series_name ASC NULLS FIRST, season_number ASC NULLS FIRST, episode_number ASC NULLS FIRST, genre ASC NULLS FIRST, target_age_group ASC NULLS FIRST, production_type ASC NULLS FIRST, duration_minutes ASC NULLS FIRST, production_cost_euros ASC NULLS FIRST, ingestion_date, record_key ASC NULLS FIRST) AS rn
    FROM (SELECT trim(content_id, {ws}) AS content_id, trim(title, {ws}) AS title, trim(series_name, {ws}) AS series_name, season_number AS season_number, episode_number AS episode_number, trim(genre, {ws}) AS genre, trim(target_age_group, {ws}) AS target_age_group, trim(production_type, {ws}) AS production_type, release_date AS release_date, duration_minutes AS duration_minutes, production_cost_euros AS production_cost_euros, ingestion_date, content_id AS record_key FROM (SELECT * FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents)) l WHERE content_id IS NOT NULL) n
) s WHERE rn > 1
UNION ALL
SELECT 'users' AS source, user_id AS record_key, CASE WHEN user_id IS NULL THEN 'missing_required' WHEN registration_date IS NULL THEN 'missing_required' WHEN age IS NULL THEN 'missing_required'  END AS reason FROM (SELECT * FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)) l WHERE NOT coalesce((user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL), false)
UNION ALL
SELECT 'users', record_key, 'superseded' FROM (
    SELECT record_key, row_number() OVER (PARTITION BY user_id ORDER BY registration_date ASC NULLS FIRST, country ASC NULLS FIRST, age ASC NULLS FIRST, subscription_type ASC NULLS FIRST, ingestion_date, record_key ASC NULLS FIRST) AS rn
    FROM (SELECT trim(user_id, {ws}) AS user_id, registration_date AS registration_date, upper(trim(country, {ws})) AS country, age AS age, trim(subscription_type, {ws}) AS subscription_type, ingestion_date, user_id AS record_key FROM (SELECT * FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users)) l WHERE user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL) n
) s WHERE rn > 1
UNION ALL
SELECT 'viewing_logs' AS source, session_id AS record_key, CASE WHEN session_id IS NULL THEN 'missing_required' WHEN watch_duration_seconds IS NULL THEN 'missing_required' WHEN watch_duration_seconds <= 0 THEN 'non_positive_seconds' END AS reason FROM (SELECT * FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)) l WHERE NOT coalesce((session_id IS NOT NULL AND watch_duration_seconds > 0), false)
UNION ALL
SELECT 'viewing_logs', record_key, 'superseded' FROM (
    SELECT record_key, row_number() OVER (PARTITION BY session_id ORDER BY start_timestamp DESC NULLS LAST, user_id ASC NULLS FIRST, content_id ASC NULLS FIRST, end_timestamp ASC NULLS FIRST, watch_duration_seconds ASC NULLS FIRST, device_type ASC NULLS FIRST, os ASC NULLS FIRST, ingestion_date, record_key ASC NULLS FIRST) AS rn
    FROM (SELECT trim(session_id, {ws}) AS session_id, trim(user_id, {ws}) AS user_id, trim(content_id, {ws}) AS content_id, start_timestamp AS start_timestamp, end_timestamp AS end_timestamp, watch_duration_seconds AS watch_duration_seconds, lower(trim(device_type, {ws})) AS device_type, lower(trim(os, {ws})) AS os, ingestion_date, session_id AS record_key FROM (SELECT * FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs)) l WHERE session_id IS NOT NULL AND watch_duration_seconds > 0) n
) s WHERE rn > 1
UNION ALL
SELECT 'social_media_mentions' AS source, mention_id AS record_key, CASE WHEN mention_id IS NULL THEN 'missing_required' WHEN mention_text IS NULL THEN 'missing_required' WHEN content_title_mentioned IS NULL THEN 'missing_required'  END AS reason FROM (SELECT * FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)) l WHERE NOT coalesce((mention_id IS NOT NULL AND mention_text IS NOT NULL AND content_title_mentioned IS NOT NULL), false)
UNION ALL
SELECT 'social_media_mentions', record_key, 'superseded' FROM (
    SELECT record_key, row_number() OVER (PARTITION BY mention_id ORDER BY publication_timestamp DESC NULLS LAST, content_title_mentioned ASC NULLS FIRST, content_id ASC NULLS FIRST, platform ASC NULLS FIRST, author_id ASC NULLS FIRST, mention_text ASC NULLS FIRST, likes_count ASC NULLS FIRST, shares_count ASC NULLS FIRST, ingestion_date, record_key ASC NULLS FIRST) AS rn
    FROM (SELECT trim(mention_id, {ws}) AS mention_id, trim(content_title_mentioned, {ws}) AS content_title_mentioned, trim(content_id, {ws}) AS content_id, trim(platform, {ws}) AS platform, trim(author_id, {ws}) AS author_id, trim(mention_text, {ws}) AS mention_text, likes_count AS likes_count, shares_count AS shares_count, publication_timestamp AS publication_timestamp, ingestion_date, mention_id AS record_key FROM (SELECT * FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)) l WHERE mention_id IS NOT NULL AND mention_text IS NOT NULL AND content_title_mentioned IS NOT NULL) n
) s WHERE rn > 1
