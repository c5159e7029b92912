SELECT seller_id, CAST(count(DISTINCT CASE WHEN delivery_date <> 0 THEN order_id END) AS BIGINT) AS delivered_orders,
    CAST(count(DISTINCT CASE WHEN delivery_date <> 0 AND delivery_date > estimated_date_delivery THEN order_id END) AS BIGINT) AS late_orders,
    CAST(CASE WHEN count(DISTINCT CASE WHEN delivery_date <> 0 THEN order_id END) > 0
         THEN count(DISTINCT CASE WHEN delivery_date <> 0 AND delivery_date > estimated_date_delivery THEN order_id END)
              / count(DISTINCT CASE WHEN delivery_date <> 0 THEN order_id END) END AS DOUBLE) AS late_share
FROM f_o x JOIN dim_seller s ON x.seller_fk = s.seller_id_sk
GROUP BY seller_id
