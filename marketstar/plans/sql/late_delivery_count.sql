SELECT CAST(count(*) FILTER (WHERE delivery_date > estimated_date_delivery) AS BIGINT) AS late_delivered
FROM fact_orders
