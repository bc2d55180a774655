-- Per catalogue episode: sessions, mentions and likes.
SELECT c.content_id, coalesce(v.views, 0) AS views, coalesce(m.mentions, 0) AS mentions, coalesce(m.likes, 0) AS likes
FROM base_contents c
LEFT JOIN (SELECT content_id, COUNT(*) AS views FROM viewing_enriched GROUP BY content_id) v ON c.content_id = v.content_id
LEFT JOIN (SELECT content_id, COUNT(*) AS mentions, SUM(likes_count) AS likes FROM base_social_mentions
           WHERE content_id IS NOT NULL GROUP BY content_id) m ON c.content_id = m.content_id
