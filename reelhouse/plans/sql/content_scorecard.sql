-- One scorecard row per catalogue episode.
WITH aud AS (
    SELECT content_id, COUNT(*) AS views, COUNT(DISTINCT user_id) AS active_users,
       coalesce(SUM(CAST(round(view_duration_minutes * 60) AS BIGINT)), 0) / 3600.0 AS total_hours,
       count_if(is_completed_view) AS completed_views, AVG(completion_rate) AS avg_completion_rate FROM viewing_enriched GROUP BY content_id
), senti AS (
    SELECT content_id, COUNT(*) AS mentions, AVG(sentiment_score) AS avg_sentiment
    FROM mention_scores WHERE content_id IS NOT NULL GROUP BY content_id
), card AS (
    SELECT c.content_id, c.series_name, coalesce(a.views, 0) AS views, coalesce(a.active_users, 0) AS active_users,
           CAST(coalesce(a.total_hours, 0) AS DOUBLE) AS total_hours, coalesce(a.completed_views, 0) AS completed_views,
           a.avg_completion_rate, coalesce(s.mentions, 0) AS mentions, s.avg_sentiment,
           CASE WHEN coalesce(a.total_hours, 0) > 0 THEN c.production_cost_euros / a.total_hours END AS cost_per_viewing_hour
    FROM base_contents c LEFT JOIN aud a ON c.content_id = a.content_id LEFT JOIN senti s ON c.content_id = s.content_id
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY series_name ORDER BY total_hours DESC) AS BIGINT) AS rank_in_series
FROM card
