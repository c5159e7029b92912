SELECT p.product_category, CAST(count(*) AS BIGINT) AS delivered_lines,
    CAST(avg(CASE WHEN o.late THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS late_share
FROM (SELECT DISTINCT order_id, order_item_id, product_id FROM order_lines) l
JOIN (SELECT DISTINCT order_id, CAST(delivered_ts AS DATE) > CAST(estimated_ts AS DATE) AS late
      FROM src_orders WHERE delivered_ts IS NOT NULL AND estimated_ts IS NOT NULL) o ON l.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT product_id, product_category FROM shop_products) p ON l.product_id = p.product_id
GROUP BY p.product_category
