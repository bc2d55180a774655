-- Series with viewers ranked by binge share, then viewers, then name.
WITH s AS (
    SELECT series_name, MAX(binge_watchers_count) AS binge_watchers_count, MAX(total_viewers) AS total_viewers
    FROM dim_series WHERE total_viewers > 0 GROUP BY series_name
)
SELECT CAST(row_number() OVER (ORDER BY CAST(binge_watchers_count AS DOUBLE) / total_viewers DESC, total_viewers DESC, series_name ASC) AS BIGINT) AS rank_position,
       series_name, binge_watchers_count, total_viewers, CAST(binge_watchers_count AS DOUBLE) / total_viewers AS binge_share
FROM s
