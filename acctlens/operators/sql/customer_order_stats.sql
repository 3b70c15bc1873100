-- Per buyer: orders, first and last order and spend from lines.
WITH s AS (
  SELECT order_id, sum(quantity * unit_price) AS spend FROM (SELECT DISTINCT * FROM order_lines)
  GROUP BY order_id)
SELECT o.user_id, CAST(count(*) AS BIGINT) AS orders, min(o.order_date) AS first_order_at,
       max(o.order_date) AS last_order_at,
       CAST(coalesce(sum(s.spend), 0) AS DECIMAL(38, 2)) AS spend,
       CAST(coalesce(sum(s.spend), 0) AS DOUBLE) / count(*) AS avg_order_spend
FROM shop_orders o LEFT JOIN s USING (order_id)
WHERE o.user_id IS NOT NULL GROUP BY o.user_id
