SELECT p.product_category, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT l.order_id) AS BIGINT) AS orders,
    CAST(coalesce(sum(l.price), 0.0) AS DOUBLE) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN (SELECT DISTINCT product_id, product_category FROM shop_products) p ON l.product_id = p.product_id
GROUP BY p.product_category
