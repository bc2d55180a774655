-- In-house series by hours watched; top ten.
SELECT CAST(row_number() OVER (ORDER BY total_hours_watched DESC, series_name ASC NULLS LAST, genre ASC NULLS LAST) AS BIGINT) AS rank_position,
       series_name, genre, production_type, total_hours_watched, unique_viewers, avg_completion_rate
FROM (
    SELECT series_name, genre, production_type, coalesce(SUM(CAST(round(view_duration_minutes * 60) AS BIGINT)), 0) / 3600.0 AS total_hours_watched,
           COUNT(DISTINCT user_id) AS unique_viewers, AVG(completion_rate) AS avg_completion_rate
    FROM viewing_enriched WHERE production_type = 'Original Studio'
    GROUP BY series_name, genre, production_type
) g
ORDER BY rank_position
LIMIT 10
