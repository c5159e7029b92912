, baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
    count(*) / any_value(x.n) AS confidence_ab, count(*) / any_value(y.n) AS confidence_ba,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
