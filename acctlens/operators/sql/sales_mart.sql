-- Orders, units and revenue for each of the 16 subsets of four dimensions.
WITH l AS (SELECT DISTINCT order_line_id, order_id, product_id, quantity, unit_price
           FROM order_lines),
u AS (SELECT DISTINCT user_id, country FROM users),
d AS (
  SELECT l.order_id, l.quantity, l.quantity * l.unit_price AS amount,
         CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         lower(regexp_replace(u.country, '^\s+|\s+$', '', 'g')) AS buyer_country,
         lower(regexp_replace(s.country, '^\s+|\s+$', '', 'g')) AS supplier_country,
         delivery_option
  FROM l LEFT JOIN shop_orders o ON o.order_id = l.order_id
  LEFT JOIN u ON u.user_id = o.user_id
  LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id)
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END,
                      CASE WHEN grouping(buyer_country) = 0 THEN 'buyer_country' END,
                      CASE WHEN grouping(supplier_country) = 0 THEN 'supplier_country' END,
                      CASE WHEN grouping(delivery_option) = 0 THEN 'delivery_option' END)
         AS grouped_by,
       order_month, buyer_country, supplier_country, delivery_option,
       count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue
FROM d GROUP BY CUBE (order_month, buyer_country, supplier_country, delivery_option)
