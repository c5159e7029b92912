SELECT seller_id, CAST(count(*) AS BIGINT) AS lines, CAST(avg(days) AS DOUBLE) AS mean_days,
    CAST(max(CASE WHEN rk = CAST(ceil(0.5 * n) AS BIGINT) THEN days END) AS DOUBLE) AS median_days,
    CAST(max(CASE WHEN rk = CAST(ceil(0.9 * n) AS BIGINT) THEN days END) AS DOUBLE) AS p90_days,
    CAST(avg(CASE WHEN after_limit THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS after_limit_share
FROM (
    SELECT seller_id, days, after_limit,
        row_number() OVER (PARTITION BY seller_id ORDER BY days) AS rk,
        count(*) OVER (PARTITION BY seller_id) AS n
    FROM (
        SELECT l.seller_id, date_diff('second', o.approved_ts, o.pickup_ts) / 86400.0 AS days,
            coalesce(o.pickup_ts > l.limit_ts, false) AS after_limit
        FROM (SELECT DISTINCT * FROM src_lines) l
        JOIN (SELECT DISTINCT order_id, approved_ts, pickup_ts FROM (SELECT DISTINCT * FROM src_orders)
              WHERE approved_ts IS NOT NULL AND pickup_ts IS NOT NULL) o ON l.order_id = o.order_id
    )
)
GROUP BY seller_id
