SELECT o.order_id, CAST(coalesce(i.items_total, 0.0) AS DOUBLE) AS items_total,
    CAST(coalesce(p.paid_total, 0.0) AS DOUBLE) AS paid_total,
    CAST(coalesce(p.paid_total, 0.0) - coalesce(i.items_total, 0.0) AS DOUBLE) AS difference
FROM (SELECT DISTINCT order_id FROM shop_orders) o
LEFT JOIN (SELECT order_id, sum(coalesce(price, 0.0) + coalesce(shipping_cost, 0.0)) AS items_total,
                  sum(coalesce(CAST(price AS DECIMAL(18, 2)), 0) + coalesce(CAST(shipping_cost AS DECIMAL(18, 2)), 0)) AS items_exact
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id) i ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid_total, sum(CAST(payment_value AS DECIMAL(18, 2))) AS paid_exact
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id) p ON o.order_id = p.order_id
WHERE abs(coalesce(i.items_exact, 0) - coalesce(p.paid_exact, 0)) > 0.01
