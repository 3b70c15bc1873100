-- The ten products with the highest revenue.
WITH r AS (
  SELECT l.product_id, p.product_name AS catalog_name, sum(l.quantity) AS units,
         sum(l.quantity * l.unit_price) AS revenue
  FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN products p USING (product_id)
  GROUP BY l.product_id, p.product_name),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank FROM r)
SELECT CAST(rank AS INTEGER) AS rank, product_id, catalog_name, CAST(units AS BIGINT) AS units,
       CAST(revenue AS DECIMAL(38, 2)) AS revenue
FROM k WHERE rank <= 10
