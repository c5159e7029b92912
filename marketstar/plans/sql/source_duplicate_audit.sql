SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(duplicates AS BIGINT) AS duplicates, CAST(rows_after AS BIGINT) AS rows_after, CAST(repeated_keys AS BIGINT) AS repeated_keys FROM (
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_before,
    (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_after,
    (SELECT count(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines) AS rows_before,
    (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS rows_after,
    (SELECT count(*) FROM (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'shop_users' AS table_name, (SELECT count(*) FROM shop_users) AS rows_before,
    (SELECT count(*) FROM shop_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users)) AS duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users)) AS rows_after,
    (SELECT count(*) FROM (SELECT user_name FROM shop_users WHERE user_name IS NOT NULL GROUP BY user_name HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS rows_before,
    (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS rows_after,
    (SELECT count(*) FROM (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'order_feedback' AS table_name, (SELECT count(*) FROM order_feedback) AS rows_before,
    (SELECT count(*) FROM order_feedback) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feedback)) AS duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feedback)) AS rows_after,
    (SELECT count(*) FROM (SELECT feedback_id FROM order_feedback WHERE feedback_id IS NOT NULL GROUP BY feedback_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'shop_sellers' AS table_name, (SELECT count(*) FROM shop_sellers) AS rows_before,
    (SELECT count(*) FROM shop_sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_sellers)) AS rows_after,
    (SELECT count(*) FROM (SELECT seller_id FROM shop_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)) AS repeated_keys
UNION ALL SELECT 'shop_products' AS table_name, (SELECT count(*) FROM shop_products) AS rows_before,
    (SELECT count(*) FROM shop_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS duplicates,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS rows_after,
    (SELECT count(*) FROM (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_keys
)
