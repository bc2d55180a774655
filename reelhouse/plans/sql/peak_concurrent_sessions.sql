-- For each moment at which a session starts, the sessions playing then; per day the first highest one.
WITH session AS (
    SELECT start_timestamp AS start, start_timestamp + to_seconds(watch_duration_seconds) AS stop
    FROM base_viewing_logs WHERE start_timestamp IS NOT NULL
), moment AS (
    SELECT m.start, COUNT(*) AS playing, COUNT(*) FILTER (WHERE s.start = m.start) AS started
    FROM (SELECT DISTINCT start FROM session) m JOIN session s ON s.start <= m.start AND s.stop > m.start
    GROUP BY m.start
)
SELECT CAST(start AS DATE) AS viewing_date, SUM(started) AS sessions_started, MAX(playing) AS peak_sessions,
       FIRST(start ORDER BY playing DESC, start) AS peak_at
FROM moment GROUP BY ALL
