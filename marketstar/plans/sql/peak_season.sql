SELECT d.season, CAST(count(f.orderuser_fk) AS BIGINT) AS total_users
FROM fact_orders f JOIN dim_date d ON f.order_date = d.datekey
GROUP BY d.season
ORDER BY total_users DESC, d.season ASC NULLS FIRST
LIMIT 1
