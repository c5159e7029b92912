SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_date) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_approved_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_approved_date) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE order_approved_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'pickup_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(pickup_date) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE pickup_date IS NOT NULL AND (CASE WHEN regexp_full_match(pickup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'delivered_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(delivered_date) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE delivered_date IS NOT NULL AND (CASE WHEN regexp_full_match(delivered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(delivered_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'estimated_time_delivery' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(estimated_time_delivery) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE estimated_time_delivery IS NOT NULL AND (CASE WHEN regexp_full_match(estimated_time_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(estimated_time_delivery, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM shop_orders
UNION ALL SELECT 'order_lines' AS table_name, 'pickup_limit_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(pickup_limit_date) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE pickup_limit_date IS NOT NULL AND (CASE WHEN regexp_full_match(pickup_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_limit_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM order_lines
UNION ALL SELECT 'order_feedback' AS table_name, 'feedback_form_sent_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(feedback_form_sent_date) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE feedback_form_sent_date IS NOT NULL AND (CASE WHEN regexp_full_match(feedback_form_sent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(feedback_form_sent_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM order_feedback
UNION ALL SELECT 'order_feedback' AS table_name, 'feedback_answer_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(feedback_answer_date) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE feedback_answer_date IS NOT NULL AND (CASE WHEN regexp_full_match(feedback_answer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(feedback_answer_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparseable FROM order_feedback
