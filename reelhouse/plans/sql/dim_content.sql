-- Episode dimension. Sessions and mentions are laid under each other, so one grouping sums both.
WITH event AS (
    SELECT content_id, view_duration_minutes AS minutes, NULL AS score FROM viewing_enriched
    UNION ALL BY NAME
    SELECT content_id, sentiment_score AS score FROM mention_scores
), figures AS (
    SELECT content_id, SUM(minutes) / 60 AS hours, COUNT(score) AS said, AVG(score) AS mood,
           histogram(score) AS tally
    FROM event GROUP BY content_id
)
SELECT md5(content_id) AS content_sk, base_contents.* EXCLUDE (series_name, genre, target_age_group, ingestion_date),
       year(release_date) AS release_year, ifnull(hours, 0) AS total_viewing_hours,
       production_cost_euros / nullif(hours, 0) AS cost_per_viewing_hour,
       ifnull(said, 0) AS total_mentions, mood AS avg_sentiment_score,
       ifnull(tally[1.0], 0) AS positive_mentions, ifnull(tally[-1.0], 0) AS negative_mentions, ifnull(tally[0.0], 0) AS neutral_mentions,
       positive_mentions / nullif(said, 0) AS positive_rate, negative_mentions / nullif(said, 0) AS negative_rate
FROM base_contents LEFT JOIN figures USING (content_id)
