-- Sessions of 2026-11-30 upserted with the cleaned sessions of 2026-12-01.
WITH t AS (SELECT session_id, user_id, content_id, start_timestamp, end_timestamp, watch_duration_seconds, device_type, os, ingestion_date FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY start_timestamp DESC NULLS LAST, user_id ASC NULLS FIRST,
               content_id ASC NULLS FIRST, end_timestamp ASC NULLS FIRST, watch_duration_seconds ASC NULLS FIRST,
               device_type ASC NULLS FIRST, os ASC NULLS FIRST) AS rn
        FROM (SELECT trim(session_id, {ws}) AS session_id, trim(user_id, {ws}) AS user_id, trim(content_id, {ws}) AS content_id,
                     start_timestamp, end_timestamp, watch_duration_seconds, lower(trim(device_type, {ws})) AS device_type,
                     lower(trim(os, {ws})) AS os, ingestion_date
              FROM viewing_logs WHERE ingestion_date = DATE '2026-11-30' AND session_id IS NOT NULL AND watch_duration_seconds > 0) t
    ) r WHERE rn = 1),
s AS (SELECT session_id, user_id, content_id, start_timestamp, end_timestamp, watch_duration_seconds, device_type, os, ingestion_date FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY start_timestamp DESC NULLS LAST, user_id ASC NULLS FIRST,
               content_id ASC NULLS FIRST, end_timestamp ASC NULLS FIRST, watch_duration_seconds ASC NULLS FIRST,
               device_type ASC NULLS FIRST, os ASC NULLS FIRST) AS rn
        FROM (SELECT trim(session_id, {ws}) AS session_id, trim(user_id, {ws}) AS user_id, trim(content_id, {ws}) AS content_id,
                     start_timestamp, end_timestamp, watch_duration_seconds, lower(trim(device_type, {ws})) AS device_type,
                     lower(trim(os, {ws})) AS os, ingestion_date
              FROM viewing_logs WHERE ingestion_date = DATE '2026-12-01' AND session_id IS NOT NULL AND watch_duration_seconds > 0) t
    ) r WHERE rn = 1)
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE session_id NOT IN (SELECT session_id FROM s)
