SELECT user_name, customer_zip_code, customer_city, customer_state FROM shop_users
