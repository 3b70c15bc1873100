-- Repeated primary keys of every table and repeated normalized account emails.
WITH t AS (
  SELECT 'users' AS table_name, 'user_id' AS key_column, CAST(user_id AS VARCHAR) AS key_value, md5(CAST(u AS VARCHAR)) AS r FROM users u
  UNION ALL SELECT 'users', 'email', lower(regexp_replace(email, '\s+$', '')), md5(CAST(u AS VARCHAR)) FROM users u
  UNION ALL SELECT 'sys_log', 'sys_log_id', CAST(sys_log_id AS VARCHAR), md5(CAST(s AS VARCHAR)) FROM sys_log s
  UNION ALL SELECT 'login_attempts', 'attempt_id', CAST(attempt_id AS VARCHAR), md5(CAST(a AS VARCHAR)) FROM login_attempts a
  UNION ALL SELECT 'account_calls', 'call_id', CAST(call_id AS VARCHAR), md5(CAST(c AS VARCHAR)) FROM account_calls c
  UNION ALL SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR), md5(CAST(o AS VARCHAR)) FROM shop_orders o
  UNION ALL SELECT 'order_lines', 'order_line_id', CAST(order_line_id AS VARCHAR), md5(CAST(l AS VARCHAR)) FROM order_lines l
  UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), md5(CAST(p AS VARCHAR)) FROM products p
  UNION ALL SELECT 'suppliers', 'supplier_id', CAST(supplier_id AS VARCHAR), md5(CAST(s AS VARCHAR)) FROM suppliers s
  UNION ALL SELECT 'warehouse', 'warehouse_id', CAST(warehouse_id AS VARCHAR), md5(CAST(w AS VARCHAR)) FROM warehouse w
  UNION ALL SELECT 'payment_methods', 'payment_id', CAST(payment_id AS VARCHAR), md5(CAST(p AS VARCHAR)) FROM payment_methods p
  UNION ALL SELECT 'delivery_options', 'delivery_id', CAST(delivery_id AS VARCHAR), md5(CAST(d AS VARCHAR)) FROM delivery_options d
  UNION ALL SELECT 'colors', 'color_id', CAST(color_id AS VARCHAR), md5(CAST(c AS VARCHAR)) FROM colors c)
SELECT table_name, key_column, key_value, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT r) AS BIGINT) AS distinct_rows
FROM t WHERE key_value IS NOT NULL
GROUP BY table_name, key_column, key_value HAVING count(*) > 1
