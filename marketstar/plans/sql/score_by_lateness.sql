SELECT o.late, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS forms,
    CAST(avg(f.feedback_score) AS DOUBLE) AS avg_score
FROM (
    SELECT DISTINCT order_id, CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) AS late
    FROM src_orders WHERE delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL
) o
JOIN (SELECT DISTINCT * FROM order_feedback WHERE feedback_score IS NOT NULL) f ON o.order_id = f.order_id
GROUP BY o.late
