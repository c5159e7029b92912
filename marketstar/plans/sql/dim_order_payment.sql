SELECT * FROM dim_order_payment
