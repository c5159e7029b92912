SELECT order_id, user_name, order_status, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_date, CASE WHEN regexp_full_match(order_approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_date, '%Y-%m-%d %H:%M:%S') END AS order_approved_date, CASE WHEN regexp_full_match(pickup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_date, '%Y-%m-%d %H:%M:%S') END AS pickup_date, CASE WHEN regexp_full_match(delivered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(delivered_date, '%Y-%m-%d %H:%M:%S') END AS delivered_date, CASE WHEN regexp_full_match(estimated_time_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(estimated_time_delivery, '%Y-%m-%d %H:%M:%S') END AS estimated_time_delivery FROM shop_orders
