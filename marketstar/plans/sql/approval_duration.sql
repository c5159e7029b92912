SELECT CAST(h AS INTEGER) AS order_hour, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    CAST(avg(secs) AS DOUBLE) AS avg_seconds, CAST(max(secs) AS BIGINT) AS max_seconds
FROM (
    SELECT DISTINCT order_id, hour(order_ts) AS h, date_diff('second', order_ts, approved_ts) AS secs
    FROM (SELECT DISTINCT * FROM src_orders) WHERE order_ts IS NOT NULL AND approved_ts IS NOT NULL
)
GROUP BY h
