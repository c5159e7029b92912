SELECT product_id, product_id_sk FROM dim_product
