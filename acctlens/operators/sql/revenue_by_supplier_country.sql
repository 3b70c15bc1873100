-- Lines, units and revenue per supplier country.
SELECT lower(regexp_replace(regexp_replace(s.country, '^\s+', ''), '\s+$', '')) AS country,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
GROUP BY 1
