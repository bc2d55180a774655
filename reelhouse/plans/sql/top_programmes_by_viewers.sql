-- Top ten episodes by unique_viewers.
SELECT CAST(row_number() OVER (ORDER BY unique_viewers DESC, content_id ASC) AS BIGINT) AS rank_position,
       content_id, title, unique_viewers, total_hours, sessions
FROM (
    SELECT content_id, max(title) AS title, COUNT(DISTINCT user_id) AS unique_viewers,
           coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours, COUNT(*) AS sessions
    FROM viewing_enriched GROUP BY content_id
) g
ORDER BY rank_position
LIMIT 10
