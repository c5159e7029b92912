SELECT 'item' AS pairing, CAST(b AS BIGINT) AS rows_before, CAST(b - a AS BIGINT) AS duplicates, CAST(a AS BIGINT) AS rows_after
FROM (SELECT (SELECT count(*) FROM (SELECT 1 FROM shop_orders o
    JOIN order_lines l ON o.order_id = l.order_id
    LEFT JOIN dim_product p ON l.product_id = p.product_id
    LEFT JOIN dim_seller s ON l.seller_id = s.seller_id
    LEFT JOIN (SELECT r.order_id FROM order_feedback r JOIN dim_feedback d ON d.feedback_id = r.feedback_id) fb ON o.order_id = fb.order_id
    LEFT JOIN dim_order_payment od ON o.order_id = od.order_id UNION ALL SELECT 1 FROM (SELECT o.order_id FROM shop_orders o WHERE o.order_id NOT IN (SELECT order_id FROM order_lines WHERE order_id IS NOT NULL)) o
    LEFT JOIN (SELECT r.order_id FROM order_feedback r JOIN dim_feedback d ON d.feedback_id = r.feedback_id) fb ON o.order_id = fb.order_id
    LEFT JOIN dim_order_payment od ON o.order_id = od.order_id)) AS b, (SELECT count(*) FROM fact_orders) AS a)
