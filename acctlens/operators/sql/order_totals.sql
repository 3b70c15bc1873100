-- Recomputed order totals and mismatching stored totals.
WITH l AS (
  SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS line_total
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT o.order_id, o.total_amount, l.line_total,
       CAST(round(l.line_total, 0) AS BIGINT) AS computed_total,
       (o.total_amount IS DISTINCT FROM CAST(round(l.line_total, 0) AS BIGINT)) AS mismatch
FROM shop_orders o LEFT JOIN l USING (order_id)
