-- Lines charged at a price other than the list price.
SELECT l.order_line_id, l.product_id, l.unit_price, p.unit_price AS list_price,
       CAST(l.unit_price - p.unit_price AS DECIMAL(11, 2)) AS diff
FROM (SELECT DISTINCT * FROM order_lines) l JOIN products p USING (product_id)
WHERE l.unit_price <> p.unit_price
