-- Episode ids grouped under the id part before the first _sNN token.
SELECT series_key, list_sort(list(content_id)) AS episode_ids, COUNT(*) AS episodes FROM (
    SELECT regexp_extract(content_id, '^(.*?)_s[0-9]{2}', 1) AS series_key, content_id
    FROM base_contents WHERE regexp_matches(content_id, '_s[0-9]{2}')
) s GROUP BY series_key
