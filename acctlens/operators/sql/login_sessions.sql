-- Sessions per account split by more than 30 minutes of inactivity.
WITH r AS (SELECT DISTINCT * FROM sys_log WHERE user_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(attempted_at) OVER w IS NULL
                   OR attempted_at - lag(attempted_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY attempted_at, sys_log_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY attempted_at, sys_log_id) AS sid FROM g)
SELECT user_id, min(attempted_at) AS session_start, max(attempted_at) AS session_end,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT is_authenticated) AS BIGINT) AS failures,
       bool_or(is_authenticated) AS succeeded,
       CAST(count(DISTINCT ip_address) AS BIGINT) AS distinct_ips
FROM n GROUP BY user_id, sid
