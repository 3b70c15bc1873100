-- Product pairs bought together in at least three orders.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines)
SELECT a.product_id AS product_a, c.product_id AS product_b, CAST(count(*) AS BIGINT) AS orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
