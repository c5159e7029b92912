SELECT seller_id_sk AS sk, seller_id, seller_zip_code, seller_city, seller_state FROM dim_seller
