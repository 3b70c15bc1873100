-- Each order with its buyer, delivery option and payment method.
SELECT o.order_id, o.user_id, u.email, o.order_date, o.total_amount, o.fulfillment,
       o.delivery_option, d.delivery_type, d.delivery_price, o.payment_method, p.payment_type
FROM shop_orders o
LEFT JOIN (SELECT DISTINCT user_id, email FROM users) u ON u.user_id = o.user_id
LEFT JOIN delivery_options d ON d.delivery_id = o.delivery_option
LEFT JOIN payment_methods p ON p.payment_id = o.payment_method
