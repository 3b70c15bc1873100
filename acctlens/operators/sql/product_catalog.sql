-- Each product with its supplier and color.
SELECT p.product_id, p.product_name, p.supplier_id, s.org_name, s.country AS supplier_country,
       c.color_name, p.unit_price, p.is_active
FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id
LEFT JOIN colors c ON c.color_id = p.color
