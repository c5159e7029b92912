SELECT coalesce(CAST(m // 60 AS VARCHAR), '') || ' min ' || coalesce(CAST(m % 60 AS VARCHAR), '') || ' sec' AS avg_time
FROM (
    SELECT CASE WHEN count(*) > 0 THEN CAST(sum(diff) AS BIGINT) // count(*) END AS m
    FROM (SELECT DISTINCT order_id, abs(order_time - order_approved_time) AS diff FROM f_o)
)
