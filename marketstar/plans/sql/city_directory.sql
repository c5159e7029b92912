, addresses AS (
    SELECT DISTINCT 'buyer' AS party, user_name AS id, customer_zip_code, customer_city AS city, customer_state AS state FROM shop_users
    UNION ALL SELECT DISTINCT 'seller', seller_id, seller_zip_code, seller_city, seller_state FROM shop_sellers
), cleaned AS (
    SELECT *, regexp_replace(trim(city, ' '), ' +', ' ', 'g') AS c, regexp_replace(trim(state, ' '), ' +', ' ', 'g') AS s,
        translate(c, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS city_key,
        translate(s, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS state_key
    FROM addresses WHERE city IS NOT NULL
), states AS (
    SELECT state_key, s, row_number() OVER (PARTITION BY state_key ORDER BY count(*) DESC, s) AS place FROM cleaned GROUP BY state_key, s
), cities AS (
    SELECT state_key, city_key, c, row_number() OVER (PARTITION BY state_key, city_key ORDER BY count(*) DESC, c) AS place FROM cleaned GROUP BY state_key, city_key, c
)
SELECT (SELECT s FROM states x WHERE x.place = 1 AND x.state_key IS NOT DISTINCT FROM g.state_key) AS state,
    (SELECT c FROM cities x WHERE x.place = 1 AND x.state_key IS NOT DISTINCT FROM g.state_key AND x.city_key = g.city_key) AS city,
    count(DISTINCT city) AS spellings, count(DISTINCT id) FILTER (party = 'buyer') AS buyers, count(DISTINCT id) FILTER (party = 'seller') AS sellers
FROM cleaned g GROUP BY state_key, city_key
