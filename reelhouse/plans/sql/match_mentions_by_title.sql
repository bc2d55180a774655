-- Mentions resolved to catalogue episodes by normalised title.
WITH t AS (
    SELECT trim(regexp_replace(lower(nfc_normalize(title)), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), {ws}) AS norm_title,
           MIN(content_id) AS matched_content_id
    FROM base_contents WHERE title IS NOT NULL GROUP BY 1
)
SELECT m.mention_id, m.content_id, t.matched_content_id, coalesce(m.content_id, t.matched_content_id) AS resolved_content_id
FROM base_social_mentions m
LEFT JOIN t ON trim(regexp_replace(lower(nfc_normalize(m.content_title_mentioned)), '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), {ws}) = t.norm_title
