-- How long after their issue reset codes are redeemed, by user type.
WITH e AS (
  SELECT lower(regexp_replace(email, '\s+$', '')) AS k, min(user_id) AS uid FROM users GROUP BY 1),
r AS (
  SELECT c.*, CASE WHEN c.user_id IS NOT NULL
                   THEN (SELECT max(u.user_id) FROM users u WHERE u.user_id = c.user_id)
                   ELSE e.uid END AS rid
  FROM account_calls c LEFT JOIN e ON e.k = lower(regexp_replace(c.email, '\s+$', ''))
  WHERE c.proc = 'forgot_password'),
codes AS (
  SELECT r.call_id AS code_call, r.token AS reset_code, lower(regexp_replace(r.token, '\s+$', '')) AS code,
         r.rid AS owner, u.email AS owner_email, r.called_at AS valid_from,
         r.called_at + INTERVAL 24 HOUR AS valid_to
  FROM r JOIN (SELECT DISTINCT user_id, email FROM users) u ON u.user_id = r.rid),
one AS (SELECT * FROM codes WHERE code_call IN (SELECT arg_min(code_call, (valid_from, code_call)) FROM codes GROUP BY code)),
s AS (
  SELECT c.call_id, c.called_at, o.code_call, o.code,
         o.code IS NOT NULL
           AND lower(regexp_replace(c.email, '\s+$', '')) = lower(regexp_replace(o.owner_email, '\s+$', ''))
           AND c.called_at BETWEEN o.valid_from AND o.valid_to AS ok
  FROM account_calls c LEFT JOIN one o ON o.code = lower(regexp_replace(c.token, '\s+$', ''))
  WHERE c.proc = 'set_password'),
acc AS (
  SELECT code_call, min(called_at) AS used_at FROM s WHERE ok GROUP BY code_call),
lat AS (
  SELECT CASE WHEN trim(u.user_type) = '' THEN 'C' ELSE upper(trim(u.user_type)) END AS user_type,
         (epoch_us(acc.used_at) - epoch_us(c.valid_from)) / 1e6 AS s
  FROM codes c JOIN (SELECT DISTINCT user_id, user_type FROM users) u ON u.user_id = c.owner
  LEFT JOIN acc ON acc.code_call = c.code_call),
by_type AS (
  SELECT user_type, count(*) AS issued, count(s) AS redeemed,
         list_sort(list(s) FILTER (s IS NOT NULL)) AS l
  FROM lat GROUP BY user_type)
SELECT user_type, issued, redeemed, l[1] AS min_seconds,
       l[(redeemed + 1) // 2] AS median_seconds, l[(9 * redeemed + 9) // 10] AS p90_seconds,
       l[redeemed] AS max_seconds
FROM by_type
