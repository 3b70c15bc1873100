-- One profile row per account: logins and purchases.
WITH l AS (
  SELECT user_id, count(*) FILTER (WHERE is_authenticated) AS successes,
         count(*) FILTER (WHERE NOT is_authenticated) AS failures,
         max(attempted_at) FILTER (WHERE is_authenticated) AS last_success_at
  FROM (SELECT DISTINCT * FROM sys_log) WHERE user_id IS NOT NULL GROUP BY user_id),
s AS (
  SELECT order_id, sum(quantity * unit_price) AS spend FROM (SELECT DISTINCT * FROM order_lines)
  GROUP BY order_id),
o AS (
  SELECT o.user_id, count(*) AS orders, coalesce(sum(s.spend), 0) AS spend,
         max(o.order_date) AS last_order_at
  FROM shop_orders o LEFT JOIN s USING (order_id) WHERE o.user_id IS NOT NULL GROUP BY o.user_id)
SELECT u.user_id, u.email, CAST(coalesce(l.successes, 0) AS BIGINT) AS successes,
       CAST(coalesce(l.failures, 0) AS BIGINT) AS failures, l.last_success_at,
       CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(o.spend, 0) AS DECIMAL(38, 2)) AS spend, o.last_order_at
FROM (SELECT DISTINCT user_id, email FROM users) u
LEFT JOIN l USING (user_id) LEFT JOIN o USING (user_id)
