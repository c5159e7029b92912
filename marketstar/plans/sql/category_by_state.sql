SELECT p.product_category, u.customer_state, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, product_id FROM order_lines) l
LEFT JOIN (SELECT DISTINCT product_id, product_category FROM shop_products) p ON l.product_id = p.product_id
LEFT JOIN (SELECT DISTINCT order_id, user_name FROM shop_orders) o ON l.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT user_name, customer_state FROM shop_users) u ON o.user_name = u.user_name
GROUP BY p.product_category, u.customer_state
