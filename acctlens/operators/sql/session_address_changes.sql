-- Sessions whose address differs between neighbouring rows that have one.
WITH r AS (SELECT DISTINCT * FROM sys_log WHERE user_id IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(attempted_at) OVER w IS NULL
                   OR attempted_at - lag(attempted_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY user_id ORDER BY attempted_at, sys_log_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY attempted_at, sys_log_id) AS sid FROM g),
c AS (
  SELECT *, lag(ip_address) OVER (PARTITION BY user_id, sid ORDER BY attempted_at, sys_log_id) AS before
  FROM n WHERE ip_address IS NOT NULL),
f AS (
  SELECT user_id, sid, count(*) AS changes, min((attempted_at, sys_log_id, before, ip_address)) AS x
  FROM c WHERE before <> ip_address GROUP BY user_id, sid)
SELECT n.user_id, min(n.attempted_at) AS session_start, max(n.attempted_at) AS session_end,
       CAST(any_value(f.changes) AS BIGINT) AS changes, any_value(f.x[1]) AS changed_at,
       any_value(f.x[3]) AS from_address, any_value(f.x[4]) AS to_address,
       bool_or(n.is_authenticated AND (n.attempted_at, n.sys_log_id) >= (f.x[1], f.x[2])) AS success_after
FROM n JOIN f USING (user_id, sid) GROUP BY n.user_id, n.sid
