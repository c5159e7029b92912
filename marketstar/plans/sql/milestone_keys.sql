SELECT DISTINCT l.order_id, l.order_item_id,
    CAST(year(o.order_ts) * 10000 + month(o.order_ts) * 100 + day(o.order_ts) AS INTEGER) AS order_date, CAST(year(o.approved_ts) * 10000 + month(o.approved_ts) * 100 + day(o.approved_ts) AS INTEGER) AS order_approved_date, CAST(year(o.pickup_ts) * 10000 + month(o.pickup_ts) * 100 + day(o.pickup_ts) AS INTEGER) AS pickup_date, CAST(year(o.delivered_ts) * 10000 + month(o.delivered_ts) * 100 + day(o.delivered_ts) AS INTEGER) AS delivery_date, CAST(year(o.estimated_ts) * 10000 + month(o.estimated_ts) * 100 + day(o.estimated_ts) AS INTEGER) AS estimated_date_delivery, CAST(year(l.limit_ts) * 10000 + month(l.limit_ts) * 100 + day(l.limit_ts) AS INTEGER) AS pickup_limit_date,
    CAST(hour(o.order_ts) * 10000 + minute(o.order_ts) * 100 + second(o.order_ts) AS INTEGER) AS order_time, CAST(hour(o.approved_ts) * 10000 + minute(o.approved_ts) * 100 + second(o.approved_ts) AS INTEGER) AS order_approved_time, CAST(hour(o.pickup_ts) * 10000 + minute(o.pickup_ts) * 100 + second(o.pickup_ts) AS INTEGER) AS pickup_time, CAST(hour(o.delivered_ts) * 10000 + minute(o.delivered_ts) * 100 + second(o.delivered_ts) AS INTEGER) AS delivery_time, CAST(hour(o.estimated_ts) * 10000 + minute(o.estimated_ts) * 100 + second(o.estimated_ts) AS INTEGER) AS estimated_time_delivery, CAST(hour(l.limit_ts) * 10000 + minute(l.limit_ts) * 100 + second(l.limit_ts) AS INTEGER) AS pickup_limit_time
FROM src_lines l LEFT JOIN (SELECT DISTINCT * FROM src_orders) o ON l.order_id = o.order_id
