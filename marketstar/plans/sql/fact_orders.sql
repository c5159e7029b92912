SELECT CAST(row_number() OVER (ORDER BY orderuser_fk ASC NULLS FIRST, orderitem_id ASC NULLS FIRST, product_fk ASC NULLS FIRST, feedback_fk ASC NULLS FIRST, seller_fk ASC NULLS FIRST, feedback_form_sent_date ASC NULLS FIRST, feedback_answer_date ASC NULLS FIRST, order_date ASC NULLS FIRST, order_approved_date ASC NULLS FIRST, pickup_date ASC NULLS FIRST, delivery_date ASC NULLS FIRST, estimated_date_delivery ASC NULLS FIRST, pickup_limit_date ASC NULLS FIRST, order_time ASC NULLS FIRST, order_approved_time ASC NULLS FIRST, pickup_time ASC NULLS FIRST, delivery_time ASC NULLS FIRST, estimated_time_delivery ASC NULLS FIRST, pickup_limit_time ASC NULLS FIRST, price ASC NULLS FIRST, shipping_cost ASC NULLS FIRST) AS BIGINT) AS factid, * FROM fact_orders
