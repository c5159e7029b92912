SELECT CAST(delivered_ts AS DATE) AS delivery_day, CAST(count(*) AS BIGINT) AS delivered,
    CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late
FROM (
    SELECT order_id, any_value(delivered_ts) AS delivered_ts,
        any_value(CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE)) AS late
    FROM src_orders WHERE delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL
    GROUP BY order_id
)
GROUP BY CAST(delivered_ts AS DATE)
