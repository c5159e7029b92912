SELECT l.seller_id, CAST(count(*) AS BIGINT) AS checked_lines,
    CAST(count(*) FILTER (WHERE o.pickup_ts > l.limit_ts) AS BIGINT) AS breached_lines,
    CAST(count(*) FILTER (WHERE o.pickup_ts > l.limit_ts) AS DOUBLE) / count(*) AS breach_share
FROM (SELECT DISTINCT * FROM src_lines) l
JOIN (SELECT DISTINCT order_id, pickup_ts FROM (SELECT DISTINCT * FROM src_orders)) o ON l.order_id = o.order_id
WHERE l.limit_ts IS NOT NULL AND o.pickup_ts IS NOT NULL
GROUP BY l.seller_id
