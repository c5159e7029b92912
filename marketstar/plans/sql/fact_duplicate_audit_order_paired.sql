SELECT 'order' AS pairing, CAST(b AS BIGINT) AS rows_before, CAST(b - a AS BIGINT) AS duplicates, CAST(a AS BIGINT) AS rows_after
FROM (
    SELECT
        (SELECT count(*) FROM shop_orders o
            JOIN order_lines i ON i.order_id = o.order_id
            JOIN (SELECT x.order_id FROM order_lines x LEFT JOIN dim_product p ON x.product_id = p.product_id) pp
              ON pp.order_id = o.order_id
            JOIN (SELECT x.order_id FROM order_lines x LEFT JOIN dim_seller s ON x.seller_id = s.seller_id) ss
              ON ss.order_id = o.order_id
            JOIN order_lines mm ON mm.order_id = o.order_id
            LEFT JOIN (SELECT r.order_id FROM order_feedback r JOIN dim_feedback d ON d.feedback_id = r.feedback_id) fb
              ON fb.order_id = o.order_id
            LEFT JOIN dim_order_payment od ON od.order_id = o.order_id)
        + (SELECT count(*) FROM (SELECT o.order_id FROM shop_orders o
                                 WHERE o.order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)) o
            LEFT JOIN (SELECT r.order_id FROM order_feedback r JOIN dim_feedback d ON d.feedback_id = r.feedback_id) fb
              ON fb.order_id = o.order_id
            LEFT JOIN dim_order_payment od ON od.order_id = o.order_id) AS b,
        (SELECT count(*) FROM fact_orders_order_paired) AS a
)
