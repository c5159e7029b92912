SELECT CAST(hour(order_ts) AS INTEGER) AS order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM src_orders WHERE order_ts IS NOT NULL
GROUP BY hour(order_ts)
