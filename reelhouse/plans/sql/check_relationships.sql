-- Cleaned sessions whose account or episode has no cleaned parent.
SELECT 'user_id' AS rule, session_id, user_id AS key_value FROM base_viewing_logs l
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM base_users u WHERE u.user_id = l.user_id)
UNION ALL
SELECT 'content_id', session_id, content_id FROM base_viewing_logs l
WHERE content_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM base_contents c WHERE c.content_id = l.content_id)
