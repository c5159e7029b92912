SELECT 'dim_feedback' AS table_name, 'feedback_sk' AS key_column, 'duplicate' AS rule, CAST(count(feedback_sk) - count(DISTINCT feedback_sk) AS BIGINT) AS violations FROM dim_feedback
UNION ALL SELECT 'dim_feedback', 'feedback_sk', 'null', CAST(count(*) - count(feedback_sk) AS BIGINT) FROM dim_feedback
UNION ALL SELECT 'dim_seller' AS table_name, 'seller_id_sk' AS key_column, 'duplicate' AS rule, CAST(count(seller_id_sk) - count(DISTINCT seller_id_sk) AS BIGINT) AS violations FROM dim_seller
UNION ALL SELECT 'dim_seller', 'seller_id_sk', 'null', CAST(count(*) - count(seller_id_sk) AS BIGINT) FROM dim_seller
UNION ALL SELECT 'dim_product' AS table_name, 'product_id_sk' AS key_column, 'duplicate' AS rule, CAST(count(product_id_sk) - count(DISTINCT product_id_sk) AS BIGINT) AS violations FROM dim_product
UNION ALL SELECT 'dim_product', 'product_id_sk', 'null', CAST(count(*) - count(product_id_sk) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_order_payment' AS table_name, 'order_id_sk' AS key_column, 'duplicate' AS rule, CAST(count(order_id_sk) - count(DISTINCT order_id_sk) AS BIGINT) AS violations FROM dim_order_payment
UNION ALL SELECT 'dim_order_payment', 'order_id_sk', 'null', CAST(count(*) - count(order_id_sk) AS BIGINT) FROM dim_order_payment
UNION ALL SELECT 'dim_date' AS table_name, 'datekey' AS key_column, 'duplicate' AS rule, CAST(count(datekey) - count(DISTINCT datekey) AS BIGINT) AS violations FROM dim_date
UNION ALL SELECT 'dim_date', 'datekey', 'null', CAST(count(*) - count(datekey) AS BIGINT) FROM dim_date
UNION ALL SELECT 'dim_time' AS table_name, 'timekey' AS key_column, 'duplicate' AS rule, CAST(count(timekey) - count(DISTINCT timekey) AS BIGINT) AS violations FROM dim_time
UNION ALL SELECT 'dim_time', 'timekey', 'null', CAST(count(*) - count(timekey) AS BIGINT) FROM dim_time
UNION ALL SELECT 'fact_orders' AS table_name, 'factid' AS key_column, 'duplicate' AS rule, CAST(count(factid) - count(DISTINCT factid) AS BIGINT) AS violations FROM (SELECT CAST(row_number() OVER (ORDER BY orderuser_fk ASC NULLS FIRST, orderitem_id ASC NULLS FIRST, product_fk ASC NULLS FIRST, feedback_fk ASC NULLS FIRST, seller_fk ASC NULLS FIRST, feedback_form_sent_date ASC NULLS FIRST, feedback_answer_date ASC NULLS FIRST, order_date ASC NULLS FIRST, order_approved_date ASC NULLS FIRST, pickup_date ASC NULLS FIRST, delivery_date ASC NULLS FIRST, estimated_date_delivery ASC NULLS FIRST, pickup_limit_date ASC NULLS FIRST, order_time ASC NULLS FIRST, order_approved_time ASC NULLS FIRST, pickup_time ASC NULLS FIRST, delivery_time ASC NULLS FIRST, estimated_time_delivery ASC NULLS FIRST, pickup_limit_time ASC NULLS FIRST, price ASC NULLS FIRST, shipping_cost ASC NULLS FIRST) AS BIGINT) AS factid, * FROM fact_orders)
UNION ALL SELECT 'fact_orders', 'factid', 'null', CAST(count(*) - count(factid) AS BIGINT) FROM (SELECT CAST(row_number() OVER (ORDER BY orderuser_fk ASC NULLS FIRST, orderitem_id ASC NULLS FIRST, product_fk ASC NULLS FIRST, feedback_fk ASC NULLS FIRST, seller_fk ASC NULLS FIRST, feedback_form_sent_date ASC NULLS FIRST, feedback_answer_date ASC NULLS FIRST, order_date ASC NULLS FIRST, order_approved_date ASC NULLS FIRST, pickup_date ASC NULLS FIRST, delivery_date ASC NULLS FIRST, estimated_date_delivery ASC NULLS FIRST, pickup_limit_date ASC NULLS FIRST, order_time ASC NULLS FIRST, order_approved_time ASC NULLS FIRST, pickup_time ASC NULLS FIRST, delivery_time ASC NULLS FIRST, estimated_time_delivery ASC NULLS FIRST, pickup_limit_time ASC NULLS FIRST, price ASC NULLS FIRST, shipping_cost ASC NULLS FIRST) AS BIGINT) AS factid, * FROM fact_orders)
