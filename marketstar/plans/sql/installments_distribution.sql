SELECT payment_installments, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM f_o WHERE payment_installments IS NOT NULL
GROUP BY payment_installments ORDER BY payment_installments
