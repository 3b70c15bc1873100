-- Active accounts with no successful login in the 90 days before 2024-12-01.
WITH l AS (
  SELECT user_id, max(attempted_at) AS last_success_at FROM sys_log
  WHERE is_authenticated AND user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.email, l.last_success_at
FROM (SELECT DISTINCT user_id, email, is_active FROM users) u LEFT JOIN l USING (user_id)
WHERE (u.is_active IS NULL OR u.is_active)
  AND (l.last_success_at IS NULL
       OR l.last_success_at < TIMESTAMP '2024-12-01 00:00:00' - INTERVAL 90 DAY)
