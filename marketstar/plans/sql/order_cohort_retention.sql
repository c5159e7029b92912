SELECT CAST(date_trunc('month', f.first_date) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS buyers,
    CAST(avg(CASE WHEN date_diff('second', f.first_date, a.next_date) / 86400.0 <= 30 THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS again_30d,
    CAST(avg(CASE WHEN date_diff('second', f.first_date, a.next_date) / 86400.0 <= 90 THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS again_90d,
    CAST(avg(CASE WHEN date_diff('second', f.first_date, a.next_date) / 86400.0 <= 180 THEN 1.0 ELSE 0.0 END) AS DOUBLE) AS again_180d
FROM (
    SELECT user_name, first_date, first_id FROM (
        SELECT user_name, order_date AS first_date, order_id AS first_id,
            row_number() OVER (PARTITION BY user_name ORDER BY order_date, order_id) AS rk
        FROM (SELECT user_name, order_id, min(order_ts) AS order_date FROM src_orders
              WHERE user_name IS NOT NULL AND order_ts IS NOT NULL GROUP BY user_name, order_id)
    ) WHERE rk = 1
) f
LEFT JOIN (
    SELECT user_name, order_date AS next_date FROM (
        SELECT user_name, order_date,
            row_number() OVER (PARTITION BY user_name ORDER BY order_date, order_id) AS rk
        FROM (SELECT user_name, order_id, min(order_ts) AS order_date FROM src_orders
              WHERE user_name IS NOT NULL AND order_ts IS NOT NULL GROUP BY user_name, order_id)
    ) WHERE rk = 2
) a ON f.user_name = a.user_name
GROUP BY date_trunc('month', f.first_date)
