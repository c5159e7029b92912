SELECT CAST(b AS BIGINT) AS rows_before, CAST(b - a AS BIGINT) AS duplicates, CAST(a AS BIGINT) AS rows_after
FROM (SELECT (SELECT count(*) FROM shop_orders o LEFT JOIN shop_users u ON o.user_name = u.user_name
                LEFT JOIN order_payments p ON o.order_id = p.order_id) AS b,
             (SELECT count(*) FROM order_rows) AS a)
