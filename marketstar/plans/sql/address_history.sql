, addresses AS (
    SELECT DATE '2018-07-01' AS seen, 'buyer' AS party, * FROM earlier_users
    UNION ALL SELECT DATE '2018-07-01', 'seller', * FROM earlier_sellers
    UNION ALL SELECT DATE '2020-11-01', 'buyer', * FROM shop_users
    UNION ALL SELECT DATE '2020-11-01', 'seller', * FROM shop_sellers
), spans AS (
    SELECT party, user_name AS party_id, customer_zip_code AS zip_code, customer_city AS city, customer_state AS state, min(seen) AS valid_from, max(seen) AS last_seen
    FROM addresses GROUP BY ALL
)
SELECT party, party_id, zip_code, city, state, valid_from,
    CASE WHEN last_seen < max(last_seen) OVER (PARTITION BY party, party_id) THEN DATE '2020-11-01' END AS valid_to, valid_to IS NULL AS is_current
FROM spans
