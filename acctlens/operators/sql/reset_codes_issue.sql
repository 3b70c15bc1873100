-- Reset codes issued by forgot-password calls, valid for 24 hours.
WITH e AS (
  SELECT lower(regexp_replace(email, '\s+$', '')) AS k, min(user_id) AS uid FROM users GROUP BY 1),
r AS (
  SELECT c.*, CASE WHEN c.user_id IS NOT NULL
                   THEN (SELECT max(u.user_id) FROM users u WHERE u.user_id = c.user_id)
                   ELSE e.uid END AS rid
  FROM account_calls c LEFT JOIN e ON e.k = lower(regexp_replace(c.email, '\s+$', ''))
  WHERE c.proc = 'forgot_password')
SELECT r.call_id, CASE WHEN r.rid IS NULL THEN 'NOT_FOUND' ELSE 'ISSUED' END AS outcome,
       r.rid AS user_id, u.email AS email,
       CASE WHEN r.rid IS NOT NULL THEN r.token END AS reset_code,
       CASE WHEN r.rid IS NOT NULL THEN r.called_at END AS valid_from,
       CASE WHEN r.rid IS NOT NULL THEN r.called_at + INTERVAL 24 HOUR END AS valid_to
FROM r LEFT JOIN (SELECT DISTINCT user_id, email FROM users) u ON u.user_id = r.rid
