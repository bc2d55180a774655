-- Every visual for November 2026, smartphones and tablets, by week from Sunday.
WITH chosen AS (
    FROM viewing_enriched
    WHERE viewing_date BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' AND device_type IN ('smartphone', 'tablette')
), placed AS (
    SELECT 'total' AS visual, NULL AS item, NULL AS sub_item, * FROM chosen
    UNION ALL SELECT 'production_type', production_type, NULL, * FROM chosen
    UNION ALL SELECT 'device', device_type, NULL, * FROM chosen
    UNION ALL SELECT 'genre_trend', strftime(viewing_date - dayofweek(viewing_date)::INT, '%Y-%m-%d'), genre, * FROM chosen
    UNION ALL SELECT 'peak_hours', strftime(viewing_date, '%A'), hour(start_timestamp)::VARCHAR, * FROM chosen
)
SELECT visual, item, sub_item, COUNT(*) AS sessions, COUNT(DISTINCT user_id) AS unique_viewers,
       SUM(view_duration_minutes) / 60 AS total_hours, AVG(completion_rate) AS avg_completion_rate
FROM placed GROUP BY ALL
