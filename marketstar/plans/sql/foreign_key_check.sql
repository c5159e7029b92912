SELECT 'orderuser_fk' AS fk_column, 'dim_order_payment' AS dim_table,
    CAST(count(*) FILTER (WHERE k.order_id_sk IS NULL AND (f.orderuser_fk IS NULL OR f.orderuser_fk = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.order_id_sk IS NULL AND f.orderuser_fk <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT order_id_sk FROM dim_order_payment) k ON f.orderuser_fk = k.order_id_sk
UNION ALL SELECT 'product_fk' AS fk_column, 'dim_product' AS dim_table,
    CAST(count(*) FILTER (WHERE k.product_id_sk IS NULL AND (f.product_fk IS NULL OR f.product_fk = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.product_id_sk IS NULL AND f.product_fk <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT product_id_sk FROM dim_product) k ON f.product_fk = k.product_id_sk
UNION ALL SELECT 'feedback_fk' AS fk_column, 'dim_feedback' AS dim_table,
    CAST(count(*) FILTER (WHERE k.feedback_sk IS NULL AND (f.feedback_fk IS NULL OR f.feedback_fk = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.feedback_sk IS NULL AND f.feedback_fk <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT feedback_sk FROM dim_feedback) k ON f.feedback_fk = k.feedback_sk
UNION ALL SELECT 'seller_fk' AS fk_column, 'dim_seller' AS dim_table,
    CAST(count(*) FILTER (WHERE k.seller_id_sk IS NULL AND (f.seller_fk IS NULL OR f.seller_fk = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.seller_id_sk IS NULL AND f.seller_fk <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT seller_id_sk FROM dim_seller) k ON f.seller_fk = k.seller_id_sk
UNION ALL SELECT 'feedback_form_sent_date' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.feedback_form_sent_date IS NULL OR f.feedback_form_sent_date = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.feedback_form_sent_date <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.feedback_form_sent_date = k.datekey
UNION ALL SELECT 'feedback_answer_date' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.feedback_answer_date IS NULL OR f.feedback_answer_date = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.feedback_answer_date <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.feedback_answer_date = k.datekey
UNION ALL SELECT 'order_date' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.order_date IS NULL OR f.order_date = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.order_date <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.order_date = k.datekey
UNION ALL SELECT 'order_approved_date' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.order_approved_date IS NULL OR f.order_approved_date = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.order_approved_date <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.order_approved_date = k.datekey
UNION ALL SELECT 'pickup_date' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.pickup_date IS NULL OR f.pickup_date = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.pickup_date <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.pickup_date = k.datekey
UNION ALL SELECT 'delivery_date' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.delivery_date IS NULL OR f.delivery_date = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.delivery_date <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.delivery_date = k.datekey
UNION ALL SELECT 'estimated_date_delivery' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.estimated_date_delivery IS NULL OR f.estimated_date_delivery = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.estimated_date_delivery <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.estimated_date_delivery = k.datekey
UNION ALL SELECT 'pickup_limit_date' AS fk_column, 'dim_date' AS dim_table,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND (f.pickup_limit_date IS NULL OR f.pickup_limit_date = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.datekey IS NULL AND f.pickup_limit_date <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT datekey FROM dim_date) k ON f.pickup_limit_date = k.datekey
UNION ALL SELECT 'order_time' AS fk_column, 'dim_time' AS dim_table,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND (f.order_time IS NULL OR f.order_time = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND f.order_time <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT timekey FROM dim_time) k ON f.order_time = k.timekey
UNION ALL SELECT 'order_approved_time' AS fk_column, 'dim_time' AS dim_table,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND (f.order_approved_time IS NULL OR f.order_approved_time = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND f.order_approved_time <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT timekey FROM dim_time) k ON f.order_approved_time = k.timekey
UNION ALL SELECT 'pickup_time' AS fk_column, 'dim_time' AS dim_table,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND (f.pickup_time IS NULL OR f.pickup_time = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND f.pickup_time <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT timekey FROM dim_time) k ON f.pickup_time = k.timekey
UNION ALL SELECT 'delivery_time' AS fk_column, 'dim_time' AS dim_table,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND (f.delivery_time IS NULL OR f.delivery_time = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND f.delivery_time <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT timekey FROM dim_time) k ON f.delivery_time = k.timekey
UNION ALL SELECT 'estimated_time_delivery' AS fk_column, 'dim_time' AS dim_table,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND (f.estimated_time_delivery IS NULL OR f.estimated_time_delivery = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND f.estimated_time_delivery <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT timekey FROM dim_time) k ON f.estimated_time_delivery = k.timekey
UNION ALL SELECT 'pickup_limit_time' AS fk_column, 'dim_time' AS dim_table,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND (f.pickup_limit_time IS NULL OR f.pickup_limit_time = 0)) AS BIGINT) AS missing,
    CAST(count(*) FILTER (WHERE k.timekey IS NULL AND f.pickup_limit_time <> 0) AS BIGINT) AS orphans
FROM fact_orders f LEFT JOIN (SELECT DISTINCT timekey FROM dim_time) k ON f.pickup_limit_time = k.timekey
