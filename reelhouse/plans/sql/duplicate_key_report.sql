-- Trimmed keys with several valid rows: copies and distinct versions.
WITH ncontents AS (SELECT trim(content_id, {ws}) AS content_id, trim(title, {ws}) AS title, trim(series_name, {ws}) AS series_name, season_number AS season_number, episode_number AS episode_number, trim(genre, {ws}) AS genre, trim(target_age_group, {ws}) AS target_age_group, trim(production_type, {ws}) AS production_type, release_date AS release_date, duration_minutes AS duration_minutes, production_cost_euros AS production_cost_euros FROM contents WHERE ingestion_date = (SELECT max(ingestion_date) FROM contents) AND content_id IS NOT NULL),
nusers AS (SELECT trim(user_id, {ws}) AS user_id, registration_date AS registration_date, upper(trim(country, {ws})) AS country, age AS age, trim(subscription_type, {ws}) AS subscription_type FROM users WHERE ingestion_date = (SELECT max(ingestion_date) FROM users) AND user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL),
nviewing_logs AS (SELECT trim(session_id, {ws}) AS session_id, trim(user_id, {ws}) AS user_id, trim(content_id, {ws}) AS content_id, start_timestamp AS start_timestamp, end_timestamp AS end_timestamp, watch_duration_seconds AS watch_duration_seconds, lower(trim(device_type, {ws})) AS device_type, lower(trim(os, {ws})) AS os FROM viewing_logs WHERE ingestion_date = (SELECT max(ingestion_date) FROM viewing_logs) AND session_id IS NOT NULL AND watch_duration_seconds > 0),
nsocial_media_mentions AS (SELECT trim(mention_id, {ws}) AS mention_id, trim(content_title_mentioned, {ws}) AS content_title_mentioned, trim(content_id, {ws}) AS content_id, trim(platform, {ws}) AS platform, trim(author_id, {ws}) AS author_id, trim(mention_text, {ws}) AS mention_text, likes_count AS likes_count, shares_count AS shares_count, publication_timestamp AS publication_timestamp FROM social_media_mentions WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions) AND mention_id IS NOT NULL AND mention_text IS NOT NULL AND content_title_mentioned IS NOT NULL)
SELECT 'contents' AS source, content_id AS key_value, COUNT(*) AS copies,
       (SELECT COUNT(*) FROM (SELECT DISTINCT content_id, title, series_name, season_number, episode_number, genre, target_age_group, production_type, release_date, duration_minutes, production_cost_euros FROM ncontents d WHERE d.content_id = g.content_id) x) AS versions
FROM ncontents g GROUP BY content_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'users' AS source, user_id AS key_value, COUNT(*) AS copies,
       (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, registration_date, country, age, subscription_type FROM nusers d WHERE d.user_id = g.user_id) x) AS versions
FROM nusers g GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'viewing_logs' AS source, session_id AS key_value, COUNT(*) AS copies,
       (SELECT COUNT(*) FROM (SELECT DISTINCT session_id, user_id, content_id, start_timestamp, end_timestamp, watch_duration_seconds, device_type, os FROM nviewing_logs d WHERE d.session_id = g.session_id) x) AS versions
FROM nviewing_logs g GROUP BY session_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'social_media_mentions' AS source, mention_id AS key_value, COUNT(*) AS copies,
       (SELECT COUNT(*) FROM (SELECT DISTINCT mention_id, content_title_mentioned, content_id, platform, author_id, mention_text, likes_count, shares_count, publication_timestamp FROM nsocial_media_mentions d WHERE d.mention_id = g.mention_id) x) AS versions
FROM nsocial_media_mentions g GROUP BY mention_id HAVING COUNT(*) > 1
