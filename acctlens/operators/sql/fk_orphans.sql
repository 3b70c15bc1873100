-- Child key values with no parent, per foreign-key edge.
SELECT 'sys_log.user_id' AS edge, user_id AS child_value, CAST(count(*) AS BIGINT) AS child_rows
FROM sys_log WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'shop_orders.user_id', user_id, count(*) FROM shop_orders
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL
SELECT 'shop_orders.delivery_option', delivery_option, count(*) FROM shop_orders
WHERE delivery_option IS NOT NULL AND delivery_option NOT IN (SELECT delivery_id FROM delivery_options) GROUP BY delivery_option
UNION ALL
SELECT 'shop_orders.payment_method', payment_method, count(*) FROM shop_orders
WHERE payment_method IS NOT NULL AND payment_method NOT IN (SELECT payment_id FROM payment_methods) GROUP BY payment_method
UNION ALL
SELECT 'order_lines.order_id', order_id, count(*) FROM order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
UNION ALL
SELECT 'order_lines.product_id', product_id, count(*) FROM order_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL
SELECT 'order_lines.warehouse_id', warehouse_id, count(*) FROM order_lines
WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse) GROUP BY warehouse_id
UNION ALL
SELECT 'products.supplier_id', supplier_id, count(*) FROM products
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers) GROUP BY supplier_id
UNION ALL
SELECT 'products.color', color, count(*) FROM products
WHERE color IS NOT NULL AND color NOT IN (SELECT color_id FROM colors) GROUP BY color
