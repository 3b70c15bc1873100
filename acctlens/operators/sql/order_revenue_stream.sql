-- Daily orders, units and revenue of the streamed lines.
SELECT CAST(o.order_date AS DATE) AS order_day, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o USING (order_id)
GROUP BY 1
