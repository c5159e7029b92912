SELECT d.feedback_score, CAST(count(DISTINCT d.feedback_id) AS BIGINT) AS feedbacks
FROM fact_orders f JOIN dim_feedback d ON f.feedback_fk = d.feedback_sk
WHERE f.delivery_date > f.estimated_date_delivery AND d.feedback_score IS NOT NULL
GROUP BY d.feedback_score ORDER BY d.feedback_score
