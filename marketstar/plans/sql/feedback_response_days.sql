SELECT feedback_score, CAST(count(*) AS BIGINT) AS forms, CAST(count(answer_ts) AS BIGINT) AS answered,
    CAST(avg(CASE WHEN answer_ts IS NOT NULL THEN date_diff('second', sent_ts, answer_ts) / 86400.0 END) AS DOUBLE) AS avg_days
FROM (SELECT DISTINCT * FROM src_feedback)
GROUP BY feedback_score
