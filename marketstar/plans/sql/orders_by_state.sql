SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS no_orders
FROM f_o GROUP BY customer_state
