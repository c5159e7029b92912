SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM shop_orders GROUP BY order_status
