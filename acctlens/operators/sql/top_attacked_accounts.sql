-- The twenty accounts with the most failed logins.
WITH f AS (
  SELECT user_id, count(*) AS failures, count(DISTINCT ip_address) AS distinct_ips
  FROM (SELECT DISTINCT * FROM sys_log) WHERE NOT is_authenticated AND user_id IS NOT NULL
  GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY failures DESC, user_id) AS rank FROM f)
SELECT CAST(rank AS INTEGER) AS rank, r.user_id, u.email,
       CAST(failures AS BIGINT) AS failures, CAST(distinct_ips AS BIGINT) AS distinct_ips
FROM r LEFT JOIN (SELECT DISTINCT user_id, email FROM users) u USING (user_id)
WHERE rank <= 20
