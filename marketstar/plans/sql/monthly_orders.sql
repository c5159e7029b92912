SELECT d.year, d.month, CAST(count(DISTINCT x.order_id) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS fact_rows
FROM f_o x JOIN dim_date d ON x.order_date = d.datekey
GROUP BY d.year, d.month
