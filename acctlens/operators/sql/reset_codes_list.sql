-- Issued reset codes valid at 2024-06-30 12:00:00.
WITH e AS (
  SELECT lower(regexp_replace(email, '\s+$', '')) AS k, min(user_id) AS uid FROM users GROUP BY 1),
r AS (
  SELECT c.*, CASE WHEN c.user_id IS NOT NULL
                   THEN (SELECT max(u.user_id) FROM users u WHERE u.user_id = c.user_id)
                   ELSE e.uid END AS rid
  FROM account_calls c LEFT JOIN e ON e.k = lower(regexp_replace(c.email, '\s+$', ''))
  WHERE c.proc = 'forgot_password')
SELECT call_id, token AS reset_code, rid AS user_id, called_at AS valid_from,
       called_at + INTERVAL 24 HOUR AS valid_to
FROM r
WHERE rid IS NOT NULL
  AND TIMESTAMP '2024-06-30 12:00:00' BETWEEN called_at AND called_at + INTERVAL 24 HOUR
