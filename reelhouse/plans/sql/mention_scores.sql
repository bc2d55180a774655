-- Cleaned mentions with 1 for praise, else -1 for complaint, else 0, by the word stems they hold.
SELECT *, CASE WHEN regexp_matches(lower(mention_text), 'ador|super|incroyable|magnifique|excellent|bravo') THEN 1.0::DOUBLE
               WHEN regexp_matches(lower(mention_text), 'déçu|nul|mauvais|décevant') THEN -1.0 ELSE 0.0 END AS sentiment_score
FROM base_social_mentions
