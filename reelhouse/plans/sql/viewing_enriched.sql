-- Sessions joined to their account and episode, with minutes, completion and series key.
SELECT l.session_id, l.user_id, l.content_id,
       md5(coalesce(CAST(c.series_name AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS series_sk,
       l.watch_duration_seconds, c.duration_minutes AS total_duration_minutes,
       CAST(l.watch_duration_seconds AS DOUBLE) / 60.0 AS view_duration_minutes,
       CASE WHEN c.duration_minutes > 0
            THEN CAST(l.watch_duration_seconds AS DOUBLE) / (CAST(c.duration_minutes AS DOUBLE) * 60.0)
            ELSE 0.0 END AS completion_rate,
       (CASE WHEN c.duration_minutes > 0
             THEN CAST(l.watch_duration_seconds AS DOUBLE) / (CAST(c.duration_minutes AS DOUBLE) * 60.0)
             ELSE 0.0 END) >= 0.9 AS is_completed_view,
       l.start_timestamp, l.end_timestamp, CAST(l.start_timestamp AS DATE) AS viewing_date,
       l.device_type, l.os, u.country AS user_country, u.age AS user_age, u.registration_date,
       c.title, c.series_name, c.genre, c.target_age_group, c.production_type, c.release_date,
       c.duration_minutes
FROM base_viewing_logs l
JOIN base_users u ON l.user_id = u.user_id
JOIN base_contents c ON l.content_id = c.content_id
