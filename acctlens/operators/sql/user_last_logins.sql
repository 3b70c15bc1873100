-- Latest successful and failed login per account.
WITH l AS (
  SELECT user_id,
         max(attempted_at) FILTER (WHERE is_authenticated) AS last_success_at,
         max(attempted_at) FILTER (WHERE NOT is_authenticated) AS last_failure_at
  FROM sys_log WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.email, l.last_success_at, l.last_failure_at
FROM (SELECT DISTINCT user_id, email FROM users) u LEFT JOIN l USING (user_id)
