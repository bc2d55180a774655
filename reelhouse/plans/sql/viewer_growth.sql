-- For every period that someone is active in, or was just before it: who is there, and who is not.
WITH active AS (
    SELECT DISTINCT g.grain, user_id,
           CASE g.grain WHEN 'day' THEN viewing_date WHEN 'week' THEN viewing_date - dayofweek(viewing_date)::INT
           ELSE date_trunc('month', viewing_date) END::DATE AS period,
           (period + CASE g.grain WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END)::DATE AS following
    FROM viewing_enriched, (VALUES ('day'), ('week'), ('month')) g(grain) WHERE viewing_date IS NOT NULL
), first AS (
    SELECT grain, user_id, MIN(period) AS first_period FROM active GROUP BY ALL
), status AS (
    SELECT coalesce(a.grain, b.grain) AS grain, coalesce(a.period, b.following) AS period_start, a.user_id IS NOT NULL AS here,
           b.user_id IS NOT NULL AS before, coalesce(f.first_period = a.period, FALSE) AS fresh
    FROM active a FULL JOIN active b ON a.grain = b.grain AND a.user_id = b.user_id AND a.period = b.following
    LEFT JOIN first f ON f.grain = a.grain AND f.user_id = a.user_id
)
SELECT grain, period_start, count_if(here) AS active_viewers, count_if(fresh) AS new_viewers, count_if(here AND before) AS retained_viewers,
       count_if(here AND NOT before AND NOT fresh) AS returning_viewers, count_if(NOT here) AS lost_viewers
FROM status GROUP BY ALL
