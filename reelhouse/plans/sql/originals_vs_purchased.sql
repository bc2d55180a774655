-- Production types compared: episodes, viewers, hours, completion, cost and sentiment.
WITH cat AS (
    SELECT production_type, COUNT(*) AS episodes, SUM(production_cost_euros) AS total_cost
    FROM base_contents GROUP BY production_type
), aud AS (
    SELECT production_type, COUNT(DISTINCT user_id) AS viewers, SUM(view_duration_minutes) / 60.0 AS total_hours,
           AVG(completion_rate) AS avg_completion_rate
    FROM viewing_enriched GROUP BY production_type
), senti AS (
    SELECT c.production_type, AVG(m.sentiment_score) AS avg_sentiment
    FROM mention_scores m JOIN base_contents c ON m.content_id = c.content_id GROUP BY c.production_type
)
SELECT cat.production_type, cat.episodes, coalesce(aud.viewers, 0) AS viewers,
       CAST(coalesce(aud.total_hours, 0) AS DOUBLE) AS total_hours, aud.avg_completion_rate,
       CAST(cat.total_cost AS BIGINT) AS total_cost,
       CASE WHEN coalesce(aud.total_hours, 0) > 0 THEN cat.total_cost / aud.total_hours END AS cost_per_viewing_hour,
       senti.avg_sentiment
FROM cat
LEFT JOIN aud ON cat.production_type IS NOT DISTINCT FROM aud.production_type
LEFT JOIN senti ON cat.production_type IS NOT DISTINCT FROM senti.production_type
