-- Accounts connected through addresses of their successful logins.
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, ip_address FROM sys_log
  WHERE is_authenticated AND user_id IS NOT NULL AND ip_address IS NOT NULL),
uu AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b USING (ip_address)),
reach(u, v) AS (
  SELECT u, v FROM uu
  UNION
  SELECT r.u, uu.v FROM reach r JOIN uu ON uu.u = r.v),
g AS (SELECT u AS user_id, min(v) AS group_id FROM reach GROUP BY u),
s AS (SELECT group_id, count(*) AS group_size FROM g GROUP BY group_id)
SELECT user_id, group_id, CAST(group_size AS BIGINT) AS group_size
FROM g JOIN s USING (group_id) WHERE group_size >= 2
