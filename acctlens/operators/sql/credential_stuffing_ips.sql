-- Addresses whose failures hit at least five distinct emails within an hour.
WITH f AS (
  SELECT DISTINCT sys_log_id, ip_address, attempted_at, lower(regexp_replace(email, '\s+$', '')) AS k
  FROM sys_log WHERE NOT is_authenticated AND ip_address IS NOT NULL),
n AS (
  SELECT a.ip_address, a.sys_log_id, a.attempted_at, count(DISTINCT b.k) AS n
  FROM f a JOIN f b ON a.ip_address = b.ip_address
   AND b.attempted_at > a.attempted_at - INTERVAL 1 HOUR AND b.attempted_at <= a.attempted_at
  GROUP BY a.ip_address, a.sys_log_id, a.attempted_at)
SELECT ip_address, CAST(max(n) AS BIGINT) AS max_distinct_emails,
       min(attempted_at) FILTER (WHERE n >= 5) AS first_flagged_at
FROM n GROUP BY ip_address HAVING max(n) >= 5
