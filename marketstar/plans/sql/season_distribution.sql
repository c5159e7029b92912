SELECT d.season, CAST(count(*) AS BIGINT) AS fact_rows
FROM fact_orders f JOIN dim_date d ON f.order_date = d.datekey
GROUP BY d.season ORDER BY d.season
