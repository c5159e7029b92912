SELECT payment_type, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM f_o GROUP BY payment_type
ORDER BY total_orders DESC, payment_type ASC NULLS FIRST
LIMIT 1
