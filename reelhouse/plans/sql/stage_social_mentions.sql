-- The staged table equals the raw feed as a multiset of rows.
SELECT mention_id, content_title_mentioned, content_id, platform, author_id, mention_text, likes_count, shares_count, publication_timestamp, ingestion_date
FROM social_media_mentions
