SELECT d.feedback_score, CAST(count(d.feedback_score) AS BIGINT) AS no_scores
FROM fact_orders f JOIN dim_feedback d ON f.feedback_fk = d.feedback_sk
WHERE f.delivery_date > f.estimated_date_delivery
GROUP BY d.feedback_score
