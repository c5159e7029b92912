SELECT 'dim_feedback' AS dim_table, CAST(count(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS natural_keys,
    CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS extra_rows,
    CAST(coalesce(max(n) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS max_rows
FROM (SELECT feedback_id AS k, count(*) AS n FROM dim_feedback GROUP BY feedback_id)
UNION ALL SELECT 'dim_seller' AS dim_table, CAST(count(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS natural_keys,
    CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS extra_rows,
    CAST(coalesce(max(n) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS max_rows
FROM (SELECT seller_id AS k, count(*) AS n FROM dim_seller GROUP BY seller_id)
UNION ALL SELECT 'dim_product' AS dim_table, CAST(count(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS natural_keys,
    CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS extra_rows,
    CAST(coalesce(max(n) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS max_rows
FROM (SELECT product_id AS k, count(*) AS n FROM dim_product GROUP BY product_id)
UNION ALL SELECT 'dim_order_payment' AS dim_table, CAST(count(*) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS natural_keys,
    CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS repeated_keys,
    CAST(coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS extra_rows,
    CAST(coalesce(max(n) FILTER (WHERE k IS NOT NULL), 0) AS BIGINT) AS max_rows
FROM (SELECT order_id AS k, count(*) AS n FROM dim_order_payment GROUP BY order_id)
