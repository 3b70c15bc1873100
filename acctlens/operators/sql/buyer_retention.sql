-- Orders of each monthly cohort of new buyers by months since their first order.
WITH o AS (SELECT order_id, user_id, date_trunc('month', order_date) AS m
           FROM shop_orders WHERE user_id IS NOT NULL),
b AS (SELECT user_id, min(m) AS c FROM o GROUP BY user_id),
s AS (SELECT c, count(*) AS n FROM b GROUP BY c),
l AS (SELECT order_id, sum(quantity * unit_price) AS r
      FROM (SELECT DISTINCT order_line_id, order_id, quantity, unit_price FROM order_lines)
      GROUP BY order_id)
SELECT CAST(c AS DATE) AS cohort_month, CAST(datediff('month', c, m) AS INT) AS months_later,
       CAST(any_value(s.n) AS BIGINT) AS cohort_size, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) / any_value(s.n) AS retention, count(*) AS orders,
       CAST(coalesce(sum(r), 0) AS DECIMAL(38, 2)) AS revenue
FROM o JOIN b USING (user_id) JOIN s USING (c) LEFT JOIN l USING (order_id)
GROUP BY c, datediff('month', c, m)
