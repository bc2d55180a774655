-- NULL series names filled from the title without its episode suffix.
SELECT content_id, coalesce(series_name, regexp_replace(title, ' - S[0-9]+E[0-9]+$', '')) AS series_name,
       series_name IS NULL AND title IS NOT NULL AS filled
FROM base_contents
