-- Clean order lines: known order and positive quantity, with the order month.
SELECT DISTINCT l.order_line_id, l.order_id, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
       l.product_id, l.product_name, l.quantity, l.unit_price, l.shipped_date, l.warehouse_id, l.notes
FROM order_lines l JOIN shop_orders o USING (order_id)
WHERE l.quantity > 0
