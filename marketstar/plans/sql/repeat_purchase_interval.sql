SELECT user_name, CAST(count(*) AS BIGINT) AS orders, CAST(count(gap) AS BIGINT) AS gaps,
    CAST(quantile_disc(gap, 0.5) AS DOUBLE) AS median_gap_days, CAST(avg(gap) AS DOUBLE) AS mean_gap_days
FROM (
    SELECT user_name,
        date_diff('second', lag(d) OVER (PARTITION BY user_name ORDER BY d, order_id), d) / 86400.0 AS gap
    FROM (SELECT user_name, order_id, min(order_ts) AS d FROM src_orders
          WHERE user_name IS NOT NULL AND order_ts IS NOT NULL GROUP BY user_name, order_id)
)
GROUP BY user_name
HAVING count(gap) > 0
