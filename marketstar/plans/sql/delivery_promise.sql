, carrier AS (
    SELECT DISTINCT order_id, CASE WHEN regexp_full_match(carrier_delivered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(carrier_delivered_date, '%Y-%m-%d %H:%M:%S') END::DATE AS delivered
    FROM carrier_deliveries
), regions AS (
    SELECT user_name, min(customer_state) AS customer_state FROM shop_users GROUP BY user_name HAVING count(DISTINCT customer_state) = 1
), trips AS (
    SELECT DISTINCT o.order_id, s.seller_state, r.customer_state, o.order_ts::DATE AS placed, c.delivered
    FROM src_orders o JOIN carrier c ON c.order_id = o.order_id JOIN regions r ON r.user_name = o.user_name
    JOIN order_lines l ON l.order_id = o.order_id JOIN shop_sellers s ON s.seller_id = l.seller_id
    WHERE c.delivered >= o.order_ts::DATE AND s.seller_state IS NOT NULL
), months AS (
    SELECT seller_state, customer_state, date_trunc('month', placed)::DATE AS order_month, count(*) AS orders, list(delivered - placed) AS days
    FROM trips GROUP BY ALL
), promised AS (
    -- The smallest number of days that nine tenths of the known deliveries did not exceed.
    SELECT m.seller_state, m.customer_state, m.order_month, m.orders, m.days, count(t.order_id) AS known,
        list_sort(list(t.delivered - t.placed) FILTER (t.order_id IS NOT NULL))[((9 * count(t.order_id) + 9) // 10)::BIGINT] AS promise_days
    FROM months m LEFT JOIN trips t ON t.seller_state = m.seller_state AND t.customer_state = m.customer_state AND t.delivered < m.order_month
    GROUP BY ALL
)
SELECT seller_state, customer_state, order_month, known, promise_days::INTEGER AS promise_days, orders,
    CASE WHEN promise_days IS NOT NULL THEN len(list_filter(days, lambda d: d <= promise_days)) END AS kept
FROM promised
