-- Fulfilled orders that still have unshipped lines.
SELECT o.order_id, CAST(count(*) FILTER (WHERE l.shipped_date IS NULL) AS BIGINT) AS unshipped_lines,
       CAST(count(*) AS BIGINT) AS lines
FROM shop_orders o JOIN (SELECT DISTINCT * FROM order_lines) l USING (order_id)
WHERE o.fulfillment GROUP BY o.order_id
HAVING count(*) FILTER (WHERE l.shipped_date IS NULL) > 0
