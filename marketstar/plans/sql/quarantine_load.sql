, t(pattern) AS (SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'),
judged AS (
    SELECT 'shop_orders' AS table_name, false AS bad_timestamp, length(order_id) > 50 OR length(user_name) > 50 OR length(order_status) > 50 AS long_text,
        list_filter([order_date, order_approved_date, pickup_date, delivered_date, estimated_time_delivery], lambda x: x IS NOT NULL) AS times FROM shop_orders
    UNION ALL SELECT 'order_lines', false, length(order_id) > 50 OR length(product_id) > 50 OR length(seller_id) > 50, [pickup_limit_date] FROM order_lines
    UNION ALL SELECT 'shop_users', false, length(user_name) > 50 OR length(customer_city) > 50 OR length(customer_state) > 50, [] FROM shop_users
    UNION ALL SELECT 'order_payments', false, length(order_id) > 50 OR length(payment_type) > 50, [] FROM order_payments
    UNION ALL SELECT 'order_feedback', coalesce(NOT (regexp_full_match(feedback_form_sent_date, pattern) AND try_strptime(feedback_form_sent_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND feedback_form_sent_date IS NOT NULL, false)
            OR coalesce(NOT (regexp_full_match(feedback_answer_date, pattern) AND try_strptime(feedback_answer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND feedback_answer_date IS NOT NULL, false),
        length(feedback_id) > 50 OR length(order_id) > 50, [feedback_form_sent_date, feedback_answer_date] FROM order_feedback, t
    UNION ALL SELECT 'shop_sellers', false, length(seller_id) > 50 OR length(seller_city) > 50 OR length(seller_state) > 50, [] FROM shop_sellers
    UNION ALL SELECT 'shop_products', false, length(product_id) > 50 OR length(product_category) > 50, [] FROM shop_products
), outcomes AS (
    SELECT table_name, CASE WHEN bad_timestamp THEN 'bad_timestamp' WHEN long_text THEN 'long_text'
        WHEN len(list_filter(times, lambda x: regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(x, '%Y-%m-%d %H:%M:%S')::DATE NOT BETWEEN DATE '2016-01-01' AND DATE '2020-12-31')) > 0 THEN 'outside_calendar' ELSE 'accepted' END AS outcome
    FROM judged
)
SELECT table_name, outcome, count(o.table_name) AS rows
FROM (SELECT DISTINCT table_name FROM outcomes) CROSS JOIN (SELECT unnest(['accepted', 'bad_timestamp', 'long_text', 'outside_calendar']) AS outcome)
LEFT JOIN outcomes o USING (table_name, outcome) GROUP BY table_name, outcome
