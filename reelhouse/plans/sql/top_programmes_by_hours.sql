-- Top ten episodes by total_hours.
SELECT CAST(row_number() OVER (ORDER BY total_hours DESC, content_id ASC) AS BIGINT) AS rank_position,
       content_id, title, unique_viewers, total_hours, sessions
FROM (
    SELECT content_id, max(title) AS title, COUNT(DISTINCT user_id) AS unique_viewers,
           coalesce(SUM(CAST(round(view_duration_minutes * 60) AS BIGINT)), 0) / 3600.0 AS total_hours, COUNT(*) AS sessions
    FROM viewing_enriched GROUP BY content_id
) g
ORDER BY rank_position
LIMIT 10
