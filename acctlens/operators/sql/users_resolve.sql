-- Each account call resolved to an account by id, or by email when no id is given.
WITH e AS (
  SELECT lower(regexp_replace(email, '\s+$', '')) AS k, min(user_id) AS uid FROM users GROUP BY 1)
SELECT c.call_id,
       CASE WHEN c.user_id IS NOT NULL
            THEN (SELECT max(u.user_id) FROM users u WHERE u.user_id = c.user_id)
            ELSE e.uid END AS resolved_user_id,
       CASE WHEN c.user_id IS NOT NULL
            THEN CASE WHEN EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.user_id) THEN 'id' END
            WHEN e.uid IS NOT NULL THEN 'email' END AS matched_by
FROM account_calls c LEFT JOIN e ON e.k = lower(regexp_replace(c.email, '\s+$', ''))
