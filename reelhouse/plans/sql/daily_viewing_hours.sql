-- Hours, sessions and completed views per viewing day.
SELECT viewing_date, coalesce(SUM(view_duration_minutes), 0) / 60.0 AS total_hours, COUNT(*) AS sessions,
       count_if(is_completed_view) AS completed_views
FROM viewing_enriched GROUP BY viewing_date
