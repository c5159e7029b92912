SELECT s.seller_state, u.customer_state, CAST(count(*) AS BIGINT) AS lines,
    CAST(coalesce(sum(l.price), 0.0) AS DOUBLE) AS item_value,
    CAST(coalesce(sum(l.shipping_cost), 0.0) AS DOUBLE) AS freight,
    CAST(CASE WHEN coalesce(sum(l.price), 0.0) > 0 THEN coalesce(sum(l.shipping_cost), 0.0) / sum(l.price) END AS DOUBLE) AS freight_share
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM shop_sellers) s ON l.seller_id = s.seller_id
LEFT JOIN (SELECT DISTINCT order_id, user_name FROM shop_orders) o ON l.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT user_name, customer_state FROM shop_users) u ON o.user_name = u.user_name
GROUP BY s.seller_state, u.customer_state
