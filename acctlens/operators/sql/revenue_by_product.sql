-- Orders, units and revenue per product on lines.
SELECT l.product_id, p.product_name AS catalog_name,
       CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN products p USING (product_id)
GROUP BY l.product_id, p.product_name
