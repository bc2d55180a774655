-- Score and polarity of every cleaned mention.
SELECT mention_id, content_id, sentiment_score,
       CASE WHEN sentiment_score > 0 THEN 'positive' WHEN sentiment_score < 0 THEN 'negative'
            ELSE 'neutral' END AS polarity
FROM mention_scores
