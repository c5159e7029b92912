SELECT CAST(order_time // 10000 AS INTEGER) AS order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS unique_orders,
    lpad(CAST(order_time // 10000 AS VARCHAR), 2, '0') || ':00' AS hour_label
FROM f_o GROUP BY order_time // 10000 ORDER BY order_hour
