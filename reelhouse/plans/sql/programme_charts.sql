-- Ranks of episodes by viewers; a rank counts the episodes with more of them.
WITH dated AS (
    SELECT g.grain, CASE g.grain WHEN 'day' THEN viewing_date WHEN 'week' THEN viewing_date - dayofweek(viewing_date)::INT
                    ELSE date_trunc('month', viewing_date) END::DATE AS period_start, s.*
    FROM viewing_enriched s, (VALUES ('day'), ('week'), ('month')) g(grain) WHERE viewing_date IS NOT NULL
), figure AS (
    SELECT grain, period_start, content_id, COUNT(DISTINCT user_id) AS unique_viewers, SUM(view_duration_minutes) / 60 AS total_hours
    FROM dated GROUP BY ALL
), chart AS (
    SELECT *, RANK() OVER (PARTITION BY grain, period_start ORDER BY unique_viewers DESC) AS rank_position FROM figure
)
SELECT c.*, before.rank_position AS previous_rank,
       (SELECT MIN(p.rank_position) FROM chart p
        WHERE p.grain = c.grain AND p.content_id = c.content_id AND p.period_start <= c.period_start) AS best_rank,
       (SELECT COUNT(*) FROM chart p
        WHERE p.grain = c.grain AND p.content_id = c.content_id AND p.period_start <= c.period_start) AS periods_charted
FROM chart c LEFT JOIN chart before
  ON before.grain = c.grain AND before.content_id = c.content_id
 AND before.period_start = (c.period_start - CASE c.grain WHEN 'day' THEN INTERVAL 1 DAY WHEN 'week' THEN INTERVAL 7 DAY ELSE INTERVAL 1 MONTH END)::DATE
