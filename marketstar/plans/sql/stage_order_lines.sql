SELECT order_id, order_item_id, product_id, seller_id, CASE WHEN regexp_full_match(pickup_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_limit_date, '%Y-%m-%d %H:%M:%S') END AS pickup_limit_date, price, shipping_cost FROM order_lines
