, carrier AS (
    SELECT DISTINCT order_id, CASE WHEN regexp_full_match(carrier_delivered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(carrier_delivered_date, '%Y-%m-%d %H:%M:%S') END AS carrier_ts
    FROM carrier_deliveries
), shop AS (SELECT DISTINCT * FROM src_orders)
SELECT i.order_id, s.delivered_ts AS shop_delivered, c.carrier_ts AS carrier_delivered,
    date_diff('day', s.delivered_ts::DATE, c.carrier_ts::DATE)::INTEGER AS days_apart,
    s.delivered_ts::DATE > s.estimated_ts::DATE AS late_by_shop, c.carrier_ts::DATE > s.estimated_ts::DATE AS late_by_carrier
FROM (SELECT order_id FROM shop_orders UNION SELECT order_id FROM carrier_deliveries) i
LEFT JOIN shop s ON s.order_id = i.order_id LEFT JOIN carrier c ON c.order_id = i.order_id
