-- Viewing fact: five inner lookups to the dimensions.
SELECT md5(e.session_id) AS viewing_sk, du.user_sk AS user_fk, dc.content_sk AS content_fk,
       ds.series_sk AS series_fk, dd.date_sk AS date_fk, dv.device_sk AS device_fk,
       e.view_duration_minutes, e.completion_rate, e.is_completed_view, e.start_timestamp, e.end_timestamp
FROM viewing_enriched e
JOIN dim_users du ON e.user_id = du.user_id
JOIN dim_content dc ON e.content_id = dc.content_id
JOIN dim_series ds ON e.series_sk = ds.series_sk
JOIN dim_devices dv ON e.device_type = dv.device_type AND e.os = dv.os
JOIN dim_date dd ON e.viewing_date = dd.full_date
