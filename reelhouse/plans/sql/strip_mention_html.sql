-- Mention texts without markup tags, trimmed.
SELECT mention_id, trim(regexp_replace(mention_text, '<[^<>]*>', '', 'g'), {ws}) AS clean_text,
       coalesce(regexp_matches(mention_text, '<[^<>]*>'), false) AS had_markup
FROM base_social_mentions
