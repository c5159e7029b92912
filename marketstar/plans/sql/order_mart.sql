SELECT o.order_id, o.order_status, o.user_name, o.order_ts AS order_date,
    (SELECT CASE WHEN count(DISTINCT customer_state) = 1 THEN min(customer_state) END FROM shop_users u WHERE u.user_name = o.user_name) AS customer_state,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) l WHERE l.order_id = o.order_id) AS lines,
    (SELECT count(DISTINCT seller_id) FROM order_lines l WHERE l.order_id = o.order_id) AS sellers,
    coalesce((SELECT sum(price) FROM (SELECT DISTINCT * FROM order_lines) l WHERE l.order_id = o.order_id), 0) AS items_value,
    coalesce((SELECT sum(shipping_cost) FROM (SELECT DISTINCT * FROM order_lines) l WHERE l.order_id = o.order_id), 0) AS freight,
    coalesce((SELECT sum(payment_value) FROM (SELECT DISTINCT * FROM order_payments) p WHERE p.order_id = o.order_id), 0) AS paid,
    date_diff('day', order_ts::DATE, delivered_ts::DATE)::INTEGER AS delivery_days, delivered_ts::DATE > estimated_ts::DATE AS late,
    (SELECT avg(feedback_score) FROM (SELECT DISTINCT * FROM order_feedback) f WHERE f.order_id = o.order_id) AS avg_score
FROM (SELECT DISTINCT * FROM src_orders) o
