-- Cleaned mentions: latest snapshot, id, text and mentioned title required, latest
-- publication per id.
SELECT mention_id, content_title_mentioned, content_id, platform, author_id, mention_text,
       likes_count, shares_count, publication_timestamp, ingestion_date, _loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY mention_id
        ORDER BY publication_timestamp DESC NULLS LAST, content_title_mentioned ASC NULLS FIRST,
                 content_id ASC NULLS FIRST, platform ASC NULLS FIRST, author_id ASC NULLS FIRST,
                 mention_text ASC NULLS FIRST, likes_count ASC NULLS FIRST, shares_count ASC NULLS FIRST,
                 ingestion_date ASC NULLS FIRST) AS rn
    FROM (
        SELECT trim(mention_id, {ws}) AS mention_id, trim(content_title_mentioned, {ws}) AS content_title_mentioned,
               trim(content_id, {ws}) AS content_id, trim(platform, {ws}) AS platform, trim(author_id, {ws}) AS author_id,
               trim(mention_text, {ws}) AS mention_text, likes_count, shares_count, publication_timestamp,
               ingestion_date, localtimestamp AS _loaded_at
        FROM social_media_mentions
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
          AND mention_id IS NOT NULL AND mention_text IS NOT NULL AND content_title_mentioned IS NOT NULL
    ) t
) r
WHERE rn = 1
