, waits AS (
    SELECT order_ts::DATE AS placed, delivered_ts::DATE AS delivered, estimated_ts::DATE AS promised
    FROM (SELECT DISTINCT * FROM src_orders)
    WHERE order_ts IS NOT NULL AND (delivered_ts IS NOT NULL OR order_status IS NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable'))
), days AS (
    SELECT unnest(generate_series(min(least(placed, delivered))::TIMESTAMP, max(greatest(placed, delivered))::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM waits
)
SELECT day, count(*) FILTER (placed = day) AS placed, count(*) FILTER (delivered = day) AS delivered,
    count(*) FILTER (placed <= day AND (delivered IS NULL OR delivered > day)) AS waiting,
    count(*) FILTER (placed <= day AND (delivered IS NULL OR delivered > day) AND promised < day) AS overdue
FROM days, waits GROUP BY day
