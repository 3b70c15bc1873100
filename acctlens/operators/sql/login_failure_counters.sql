-- Failed logins per normalized email since its last success.
WITH log AS (
  SELECT DISTINCT sys_log_id, attempted_at, is_authenticated,
         lower(regexp_replace(email, '\s+$', '')) AS k
  FROM sys_log),
last_ok AS (
  SELECT k, max(attempted_at) AS t FROM log WHERE is_authenticated GROUP BY k),
last_ok_id AS (
  SELECT l.k, l.t, max(g.sys_log_id) AS id
  FROM last_ok l JOIN log g ON g.k = l.k AND g.attempted_at = l.t AND g.is_authenticated
  GROUP BY l.k, l.t)
SELECT g.k AS email, CAST(count(*) AS BIGINT) AS failed_attempts,
       max(g.attempted_at) AS last_failed_at
FROM log g LEFT JOIN last_ok_id o ON o.k = g.k
WHERE NOT g.is_authenticated
  AND (o.k IS NULL OR g.attempted_at > o.t OR (g.attempted_at = o.t AND g.sys_log_id > o.id))
GROUP BY g.k
