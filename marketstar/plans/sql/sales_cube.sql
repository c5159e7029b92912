, sales AS (
    SELECT l.*, o.order_month, p.product_category, s.seller_state
    FROM (SELECT DISTINCT * FROM order_lines) l
    LEFT JOIN (SELECT DISTINCT order_id, date_trunc('month', order_ts)::DATE AS order_month FROM src_orders) o USING (order_id)
    LEFT JOIN (SELECT DISTINCT product_id, product_category FROM shop_products) p USING (product_id)
    LEFT JOIN (SELECT DISTINCT seller_id, seller_state FROM shop_sellers) s USING (seller_id)
)
SELECT ['month+category+state', 'month+category', 'month+state', 'month', 'category+state', 'category', 'state', 'all'][1 + grouping(order_month, product_category, seller_state)] AS level,
    order_month, product_category, seller_state, count(*) AS lines, count(DISTINCT order_id) AS orders, coalesce(sum(price), 0) AS revenue
FROM sales GROUP BY CUBE (order_month, product_category, seller_state)
HAVING count(*) > 0
