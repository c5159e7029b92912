SELECT payment_type, CAST(n AS BIGINT) AS fact_rows, CAST(round(100.0 * n / sum(n) OVER (), 1) AS DOUBLE) AS pct
FROM (
    SELECT o.payment_type, count(*) AS n
    FROM fact_orders f JOIN dim_order_payment o ON f.orderuser_fk = o.order_id_sk
    WHERE o.payment_type IS NOT NULL AND o.payment_type <> 'not_defined'
    GROUP BY o.payment_type
)
ORDER BY payment_type
