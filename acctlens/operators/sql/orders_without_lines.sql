-- Orders that no line refers to.
SELECT order_id, user_id, order_date, total_amount FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM order_lines)
