SELECT 'lines_without_order' AS check_name, CAST(count(*) AS BIGINT) AS rows FROM order_lines WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'payments_without_order', count(*) FROM order_payments WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'feedback_without_order', count(*) FROM order_feedback WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_user', count(*) FROM shop_orders WHERE user_name IS NULL OR user_name NOT IN (SELECT user_name FROM shop_users WHERE user_name IS NOT NULL)
UNION ALL SELECT 'lines_without_product', count(*) FROM order_lines WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'lines_without_seller', count(*) FROM order_lines WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'orders_without_lines', count(DISTINCT order_id) FROM shop_orders WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_payment', count(DISTINCT order_id) FROM shop_orders WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)
