SELECT user_name, CAST(count(*) AS BIGINT) AS addresses
FROM (SELECT DISTINCT user_name, customer_zip_code, customer_city, customer_state FROM shop_users)
GROUP BY user_name HAVING count(*) > 1
