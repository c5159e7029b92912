SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS number_of_orders
FROM f_o WHERE customer_state IS NOT NULL
GROUP BY customer_state ORDER BY customer_state
