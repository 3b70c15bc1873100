-- Each line with its order, catalog product and warehouse.
SELECT l.order_line_id, l.order_id, o.order_date, o.user_id, l.product_id, l.product_name,
       p.product_name AS catalog_name, l.quantity, l.unit_price, p.unit_price AS list_price,
       l.shipped_date, w.warehouse_name
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products p ON p.product_id = l.product_id
LEFT JOIN warehouse w ON w.warehouse_id = l.warehouse_id
