, lines AS (
    SELECT *, coalesce(price, 0) + coalesce(shipping_cost, 0) AS cost,
        sum(coalesce(price, 0) + coalesce(shipping_cost, 0)) OVER (PARTITION BY order_id) AS order_cost, count(*) OVER (PARTITION BY order_id) AS n
    FROM (SELECT DISTINCT * FROM order_lines)
)
SELECT p.order_id, p.payment_sequential, l.order_item_id, l.product_id, l.seller_id, p.payment_type,
    CASE WHEN l.order_id IS NULL THEN payment_value WHEN order_cost = 0 THEN payment_value / n ELSE payment_value * cost / order_cost END AS amount
FROM (SELECT DISTINCT * FROM order_payments) p LEFT JOIN lines l ON l.order_id = p.order_id
WHERE p.payment_value IS NOT NULL
