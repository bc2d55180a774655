-- Distinct viewers, sessions and hours per genre.
SELECT genre, COUNT(DISTINCT user_id) AS unique_viewers, COUNT(*) AS sessions,
       coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours
FROM viewing_enriched GROUP BY genre
