-- Attempts, successes, failures and success rate per account.
WITH log AS (SELECT DISTINCT * FROM sys_log WHERE user_id IS NOT NULL),
c AS (
  SELECT user_id, count(*) AS a,
         count(*) FILTER (WHERE is_authenticated) AS s,
         count(*) FILTER (WHERE NOT is_authenticated) AS f
  FROM log GROUP BY user_id),
u AS (SELECT DISTINCT user_id, email FROM users)
SELECT u.user_id, u.email,
       CAST(coalesce(a, 0) AS BIGINT) AS attempts,
       CAST(coalesce(s, 0) AS BIGINT) AS successes,
       CAST(coalesce(f, 0) AS BIGINT) AS failures,
       CAST(CASE WHEN coalesce(a, 0) > 0 THEN 100.0 * s / a END AS DOUBLE) AS success_pct
FROM u LEFT JOIN c USING (user_id)
