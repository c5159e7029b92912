SELECT payment_type, CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    CAST(sum(payment_value) AS DOUBLE) AS total_value
FROM (SELECT DISTINCT * FROM order_payments)
GROUP BY payment_type
