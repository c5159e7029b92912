SELECT a.seller_id, CAST(a.lines AS BIGINT) AS lines, CAST(a.revenue AS DOUBLE) AS revenue,
    CAST(b.orders AS BIGINT) AS orders, CAST(b.late_orders AS BIGINT) AS late_orders, CAST(c.avg_score AS DOUBLE) AS avg_score
FROM (
    SELECT seller_id, count(*) AS lines, coalesce(sum(price), 0.0) AS revenue
    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY seller_id
) a
LEFT JOIN (
    SELECT so.seller_id, count(DISTINCT so.order_id) AS orders,
        count(DISTINCT CASE WHEN lo.late THEN so.order_id END) AS late_orders
    FROM (SELECT DISTINCT seller_id, order_id FROM order_lines) so
    LEFT JOIN (
        SELECT order_id, bool_or(CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE)) AS late
        FROM (SELECT DISTINCT * FROM src_orders)
        WHERE delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL
        GROUP BY order_id
    ) lo ON so.order_id = lo.order_id
    GROUP BY so.seller_id
) b ON a.seller_id IS NOT DISTINCT FROM b.seller_id
LEFT JOIN (
    SELECT so.seller_id, avg(f.feedback_score) AS avg_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_lines) so
    JOIN (SELECT DISTINCT * FROM order_feedback WHERE feedback_score IS NOT NULL) f ON so.order_id = f.order_id
    GROUP BY so.seller_id
) c ON a.seller_id IS NOT DISTINCT FROM c.seller_id
