SELECT s.seller_state, x.customer_state, CAST(count(DISTINCT x.order_id) AS BIGINT) AS orders
FROM f_o x JOIN dim_seller s ON x.seller_fk = s.seller_id_sk
GROUP BY s.seller_state, x.customer_state
