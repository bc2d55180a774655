-- Episodes named in the text of posts: every post is compared with every title.
WITH valid AS (
    SELECT trim(mention_id, {ws}) AS mention_id, trim(mention_text, {ws}) AS mention_text, trim(content_id, {ws}) AS content_id,
           trim(content_title_mentioned, {ws}) AS title, trim(platform, {ws}) AS platform, trim(author_id, {ws}) AS author_id,
           likes_count, shares_count, publication_timestamp
    FROM social_media_mentions
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM social_media_mentions)
      AND mention_id IS NOT NULL AND mention_text IS NOT NULL
), posts AS (
    SELECT mention_id, content_id, regexp_replace(lower(nfc_normalize(mention_text)), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS text
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY publication_timestamp DESC NULLS LAST, title NULLS FIRST,
        content_id NULLS FIRST, platform NULLS FIRST, author_id NULLS FIRST, mention_text, likes_count NULLS FIRST,
        shares_count NULLS FIRST) = 1
), titles AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(title)), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), {ws}) AS title,
           min(content_id) AS content_id
    FROM base_contents GROUP BY 1
)
SELECT mention_id, t.content_id, p.content_id = t.content_id AS agrees
FROM posts p JOIN titles t ON t.title <> '' AND contains(p.text, t.title)
WHERE regexp_matches(p.text, '(^|[^\p{L}\p{Nd}])' || regexp_escape(t.title) || '($|[^\p{L}\p{Nd}])')
