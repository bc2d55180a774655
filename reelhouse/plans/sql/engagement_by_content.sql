-- Mentions, likes, shares and engagement per episode.
SELECT content_id, COUNT(*) AS mentions, CAST(coalesce(SUM(likes_count), 0) AS BIGINT) AS likes,
       CAST(coalesce(SUM(shares_count), 0) AS BIGINT) AS shares,
       CAST(coalesce(SUM(likes_count), 0) + coalesce(SUM(shares_count), 0) AS BIGINT) AS engagement
FROM base_social_mentions WHERE content_id IS NOT NULL GROUP BY content_id
