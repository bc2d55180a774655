-- Cleaned sessions missing from the fact, with the first reason.
SELECT session_id, reason FROM (
    SELECT l.session_id,
           CASE WHEN u.user_id IS NULL THEN 'unknown_user'
                WHEN c.content_id IS NULL THEN 'unknown_content'
                WHEN l.device_type IS NULL OR l.os IS NULL THEN 'missing_device'
                WHEN l.start_timestamp IS NULL
                     OR CAST(l.start_timestamp AS DATE) NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-30' THEN 'off_calendar'
           END AS reason
    FROM base_viewing_logs l
    LEFT JOIN base_users u ON l.user_id = u.user_id
    LEFT JOIN base_contents c ON l.content_id = c.content_id
) r WHERE reason IS NOT NULL
