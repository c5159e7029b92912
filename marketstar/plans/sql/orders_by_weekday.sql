SELECT d.dayofweek, d.dayname, CAST(count(DISTINCT x.order_id) AS BIGINT) AS orders
FROM f_o x JOIN dim_date d ON x.order_date = d.datekey
GROUP BY d.dayofweek, d.dayname
