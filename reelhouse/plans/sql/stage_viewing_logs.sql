-- The staged table equals the raw feed as a multiset of rows.
SELECT session_id, user_id, content_id, start_timestamp, end_timestamp, watch_duration_seconds, device_type, os, ingestion_date
FROM viewing_logs
