-- Shipped lines and units per warehouse and month.
SELECT l.warehouse_id, CAST(date_trunc('month', l.shipped_date) AS DATE) AS month, w.warehouse_name,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN warehouse w USING (warehouse_id)
WHERE l.shipped_date IS NOT NULL
GROUP BY 1, 2, 3
