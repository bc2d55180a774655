-- The staged table equals the raw feed as a multiset of rows.
SELECT user_id, registration_date, country, age, subscription_type, ingestion_date
FROM users
