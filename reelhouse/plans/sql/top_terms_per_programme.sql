-- Ten most frequent words (3+ letters, not stop words) per episode.
WITH words AS (
    SELECT content_id, unnest(regexp_extract_all(lower(nfc_normalize(mention_text)), '\p{L}+')) AS word
    FROM base_social_mentions WHERE content_id IS NOT NULL
), counts AS (
    SELECT content_id, word, COUNT(*) AS occurrences FROM words
    WHERE length(word) >= 3 AND word NOT IN ('les', 'des', 'une', 'est', 'pour', 'pas', 'par', 'sur', 'que', 'qui',
        'dans', 'avec', 'mais', 'plus', 'tout', 'très', 'cette', 'son', 'ses', 'aux')
    GROUP BY content_id, word
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY occurrences DESC, word ASC) AS rank_position FROM counts
)
SELECT content_id, CAST(rank_position AS BIGINT) AS rank_position, word, occurrences FROM ranked WHERE rank_position <= 10
