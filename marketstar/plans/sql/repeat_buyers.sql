SELECT CAST(n AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS users
FROM (SELECT user_name, count(DISTINCT order_id) AS n FROM shop_orders WHERE user_name IS NOT NULL GROUP BY user_name)
GROUP BY n
