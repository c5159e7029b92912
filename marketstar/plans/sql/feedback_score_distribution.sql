SELECT feedback_score, CAST(count(*) AS BIGINT) AS forms, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    CAST(count(DISTINCT feedback_id) AS BIGINT) AS feedback_ids
FROM (SELECT DISTINCT * FROM order_feedback)
GROUP BY feedback_score
