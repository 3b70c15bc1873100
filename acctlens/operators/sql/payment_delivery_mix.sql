-- Orders and stored value per payment method and delivery option.
SELECT o.payment_method, o.delivery_option, p.payment_type, d.delivery_type,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.total_amount) AS BIGINT) AS stored_value
FROM shop_orders o
LEFT JOIN payment_methods p ON p.payment_id = o.payment_method
LEFT JOIN delivery_options d ON d.delivery_id = o.delivery_option
GROUP BY o.payment_method, o.delivery_option, p.payment_type, d.delivery_type
