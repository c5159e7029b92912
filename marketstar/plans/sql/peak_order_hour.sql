SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_users, CAST(order_time // 10000 AS INTEGER) AS order_hour
FROM f_o
GROUP BY order_time // 10000
ORDER BY total_users DESC, order_hour ASC
LIMIT 1
