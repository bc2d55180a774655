-- Back-to-back runs of one series by one user (gap 20 minutes, 3+ distinct episodes).
WITH ordered AS (
    SELECT user_id, series_name, content_id, session_id, start_timestamp, end_timestamp,
           lag(series_name) OVER w AS prev_series, lag(end_timestamp) OVER w AS prev_end
    FROM viewing_enriched
    WINDOW w AS (PARTITION BY user_id ORDER BY start_timestamp ASC NULLS FIRST, session_id)
), flagged AS (
    SELECT *, CASE WHEN series_name IS NOT NULL AND prev_series IS NOT NULL AND series_name = prev_series
                         AND prev_end IS NOT NULL AND start_timestamp IS NOT NULL
                         AND start_timestamp <= prev_end + INTERVAL 20 MINUTE THEN 0 ELSE 1 END AS new_run
    FROM ordered
), runs AS (
    SELECT *, SUM(new_run) OVER (PARTITION BY user_id ORDER BY start_timestamp ASC NULLS FIRST, session_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM flagged
), binges AS (
    SELECT user_id, run_id, MAX(series_name) AS series_name, COUNT(DISTINCT content_id) AS episodes
    FROM runs GROUP BY user_id, run_id
)
SELECT series_name, COUNT(*) AS binge_runs, COUNT(DISTINCT user_id) AS binge_users
FROM binges WHERE series_name IS NOT NULL AND episodes >= 3 GROUP BY series_name
