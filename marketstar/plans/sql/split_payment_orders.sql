SELECT CAST(n AS BIGINT) AS payments, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT order_id, count(DISTINCT payment_sequential) AS n FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
GROUP BY n
