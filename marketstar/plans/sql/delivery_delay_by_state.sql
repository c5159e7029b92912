SELECT customer_state, CAST(CASE WHEN count(x) > 0 THEN sum(x) // count(x) END AS INTEGER) AS avg_diff
FROM (
    SELECT customer_state,
        abs(date_diff('day', try_strptime(CAST(estimated_date_delivery AS VARCHAR), '%Y%m%d'), try_strptime(CAST(delivery_date AS VARCHAR), '%Y%m%d')))
        + abs(date_diff('day', try_strptime(CAST(delivery_date AS VARCHAR), '%Y%m%d'), try_strptime(CAST(order_approved_date AS VARCHAR), '%Y%m%d'))) AS x
    FROM f_o
)
GROUP BY customer_state
