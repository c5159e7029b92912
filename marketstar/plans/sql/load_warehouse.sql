SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count
    UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dim_time)
    UNION ALL SELECT 'dim_feedback', (SELECT count(*) FROM dim_feedback)
    UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM dim_seller)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 'dim_order_payment', (SELECT count(*) FROM dim_order_payment)
    UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders))
