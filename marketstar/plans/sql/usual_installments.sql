SELECT payment_installments, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM f_o GROUP BY payment_installments
ORDER BY total_orders DESC, payment_installments ASC NULLS FIRST
LIMIT 1
