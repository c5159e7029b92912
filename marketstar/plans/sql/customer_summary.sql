SELECT u.user_name, CAST(u.orders AS BIGINT) AS orders, u.first_order, u.last_order,
    CAST(coalesce(p.paid, 0.0) AS DOUBLE) AS paid
FROM (
    SELECT user_name, count(DISTINCT order_id) AS orders, min(order_ts) AS first_order, max(order_ts) AS last_order
    FROM src_orders WHERE user_name IS NOT NULL GROUP BY user_name
) u
LEFT JOIN (
    SELECT uo.user_name, sum(po.paid) AS paid
    FROM (SELECT DISTINCT user_name, order_id FROM shop_orders WHERE user_name IS NOT NULL) uo
    JOIN (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id) po
      ON uo.order_id = po.order_id
    GROUP BY uo.user_name
) p ON u.user_name = p.user_name
