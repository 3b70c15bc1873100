-- Lines ordered, shipped and still open per warehouse and day.
WITH l AS (
  SELECT DISTINCT order_line_id, warehouse_id, quantity, CAST(order_date AS DATE) AS ordered_on,
         CASE WHEN shipped_date IS NOT NULL
              THEN greatest(shipped_date, CAST(order_date AS DATE)) END AS shipped_on
  FROM order_lines JOIN shop_orders USING (order_id)),
days AS (
  SELECT CAST(unnest(generate_series(
           CAST(min(ordered_on) AS TIMESTAMP),
           CAST(greatest(max(ordered_on), max(shipped_on)) AS TIMESTAMP),
           INTERVAL 1 DAY)) AS DATE) AS day
  FROM l)
SELECT warehouse_id, day,
       count(*) FILTER (WHERE ordered_on = day) AS ordered_lines,
       count(*) FILTER (WHERE shipped_on = day) AS shipped_lines,
       count(*) FILTER (WHERE ordered_on <= day AND (shipped_on IS NULL OR shipped_on > day))
         AS open_lines,
       CAST(coalesce(sum(quantity) FILTER (
         WHERE ordered_on <= day AND (shipped_on IS NULL OR shipped_on > day)), 0) AS BIGINT)
         AS open_units
FROM l CROSS JOIN days GROUP BY ALL
