-- One quality row per table.
WITH s AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS rows,
         (SELECT count(*) FROM users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)) AS exact_repeats,
         (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
         (SELECT count(*) FROM users WHERE user_id IS NULL) AS null_keys,
         0 AS orphan_rows
  UNION ALL SELECT 'sys_log', (SELECT count(*) FROM sys_log),
         (SELECT count(*) FROM sys_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sys_log)),
         (SELECT count(*) FROM (SELECT sys_log_id FROM sys_log WHERE sys_log_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM sys_log WHERE sys_log_id IS NULL),
         (SELECT count(*) FROM sys_log WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
  UNION ALL SELECT 'login_attempts', (SELECT count(*) FROM login_attempts),
         (SELECT count(*) FROM login_attempts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM login_attempts)),
         (SELECT count(*) FROM (SELECT attempt_id FROM login_attempts WHERE attempt_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM login_attempts WHERE attempt_id IS NULL), 0
  UNION ALL SELECT 'account_calls', (SELECT count(*) FROM account_calls),
         (SELECT count(*) FROM account_calls) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_calls)),
         (SELECT count(*) FROM (SELECT call_id FROM account_calls WHERE call_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM account_calls WHERE call_id IS NULL), 0
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders),
         (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
         (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM shop_orders WHERE order_id IS NULL),
         (SELECT count(*) FROM shop_orders WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users))
            OR (delivery_option IS NOT NULL AND delivery_option NOT IN (SELECT delivery_id FROM delivery_options))
            OR (payment_method IS NOT NULL AND payment_method NOT IN (SELECT payment_id FROM payment_methods)))
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
         (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
         (SELECT count(*) FROM (SELECT order_line_id FROM order_lines WHERE order_line_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM order_lines WHERE order_line_id IS NULL),
         (SELECT count(*) FROM order_lines WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders))
            OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products))
            OR (warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouse)))
  UNION ALL SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
         (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM products WHERE product_id IS NULL),
         (SELECT count(*) FROM products WHERE (supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers))
            OR (color IS NOT NULL AND color NOT IN (SELECT color_id FROM colors)))
  UNION ALL SELECT 'suppliers', (SELECT count(*) FROM suppliers),
         (SELECT count(*) FROM suppliers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers)),
         (SELECT count(*) FROM (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM suppliers WHERE supplier_id IS NULL), 0
  UNION ALL SELECT 'warehouse', (SELECT count(*) FROM warehouse),
         (SELECT count(*) FROM warehouse) - (SELECT count(*) FROM (SELECT DISTINCT * FROM warehouse)),
         (SELECT count(*) FROM (SELECT warehouse_id FROM warehouse WHERE warehouse_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM warehouse WHERE warehouse_id IS NULL), 0
  UNION ALL SELECT 'payment_methods', (SELECT count(*) FROM payment_methods),
         (SELECT count(*) FROM payment_methods) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_methods)),
         (SELECT count(*) FROM (SELECT payment_id FROM payment_methods WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM payment_methods WHERE payment_id IS NULL), 0
  UNION ALL SELECT 'delivery_options', (SELECT count(*) FROM delivery_options),
         (SELECT count(*) FROM delivery_options) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_options)),
         (SELECT count(*) FROM (SELECT delivery_id FROM delivery_options WHERE delivery_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM delivery_options WHERE delivery_id IS NULL), 0
  UNION ALL SELECT 'colors', (SELECT count(*) FROM colors),
         (SELECT count(*) FROM colors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM colors)),
         (SELECT count(*) FROM (SELECT color_id FROM colors WHERE color_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         (SELECT count(*) FROM colors WHERE color_id IS NULL), 0)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(exact_repeats AS BIGINT) AS exact_repeats,
       CAST(repeated_keys AS BIGINT) AS repeated_keys, CAST(null_keys AS BIGINT) AS null_keys,
       CAST(orphan_rows AS BIGINT) AS orphan_rows
FROM s
