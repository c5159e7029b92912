-- The warehouse tables as CTEs over the seven raw extracts (DuckDB).
WITH
src_orders AS (
    SELECT order_id, user_name, order_status,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END AS order_ts,
        CASE WHEN regexp_full_match(order_approved_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_date, '%Y-%m-%d %H:%M:%S') END AS approved_ts,
        CASE WHEN regexp_full_match(pickup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_date, '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
        CASE WHEN regexp_full_match(delivered_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(delivered_date, '%Y-%m-%d %H:%M:%S') END AS delivered_ts,
        CASE WHEN regexp_full_match(estimated_time_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(estimated_time_delivery, '%Y-%m-%d %H:%M:%S') END AS estimated_ts
    FROM shop_orders
),
src_lines AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, shipping_cost,
        CASE WHEN regexp_full_match(pickup_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(pickup_limit_date, '%Y-%m-%d %H:%M:%S') END AS limit_ts
    FROM order_lines
),
src_feedback AS (
    SELECT feedback_id, order_id, feedback_score,
        CASE WHEN regexp_full_match(feedback_form_sent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(feedback_form_sent_date, '%Y-%m-%d %H:%M:%S') END AS sent_ts,
        CASE WHEN regexp_full_match(feedback_answer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(feedback_answer_date, '%Y-%m-%d %H:%M:%S') END AS answer_ts
    FROM order_feedback
),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS datekey, d AS datefull,
        CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
        CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
        CAST(dayofweek(d) + 1 AS INTEGER) AS dayofweek, dayname(d) AS dayname, monthname(d) AS monthname,
        CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
             WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
    FROM (SELECT CAST(generate_series AS DATE) AS d
          FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY))
),
dim_time AS (
    SELECT CAST(h * 10000 + m * 100 + s AS INTEGER) AS timekey,
        lpad(CAST(h AS VARCHAR), 2, '0') || ':' || lpad(CAST(m AS VARCHAR), 2, '0') || ':' || lpad(CAST(s AS VARCHAR), 2, '0') AS timevalue,
        CAST(h AS INTEGER) AS hour, CAST(m AS INTEGER) AS minute, CAST(s AS INTEGER) AS second,
        CASE WHEN h >= 12 THEN 'PM' ELSE 'AM' END AS period
    FROM (SELECT i // 3600 AS h, (i % 3600) // 60 AS m, i % 60 AS s FROM range(86400) t(i))
),
dim_feedback AS (
    SELECT CAST(row_number() OVER (ORDER BY feedback_id ASC NULLS FIRST, feedback_score ASC NULLS FIRST) AS BIGINT) AS feedback_sk,
        feedback_id, feedback_score
    FROM order_feedback
),
dim_seller AS (
    SELECT CAST(row_number() OVER (ORDER BY seller_id ASC NULLS FIRST, seller_zip_code ASC NULLS FIRST, seller_city ASC NULLS FIRST, seller_state ASC NULLS FIRST) AS BIGINT) AS seller_id_sk,
        seller_id, seller_zip_code, seller_city, seller_state
    FROM shop_sellers
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY product_id ASC NULLS FIRST, product_category ASC NULLS FIRST, product_name_lenght ASC NULLS FIRST, product_description_lenght ASC NULLS FIRST, product_photos_qty ASC NULLS FIRST, product_weight_g ASC NULLS FIRST, product_length_cm ASC NULLS FIRST, product_height_cm ASC NULLS FIRST, product_width_cm ASC NULLS FIRST) AS BIGINT) AS product_id_sk,
        product_id, product_category, product_name_lenght, product_description_lenght, product_photos_qty,
        product_weight_g, product_length_cm, product_height_cm, product_width_cm
    FROM shop_products
),
order_rows AS (
    SELECT DISTINCT o.order_id, o.order_status AS order_state, o.user_name AS customer_id,
        u.customer_zip_code, u.customer_city, u.customer_state,
        p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
    FROM shop_orders o
    LEFT JOIN shop_users u ON o.user_name = u.user_name
    LEFT JOIN order_payments p ON o.order_id = p.order_id
),
order_rows_int AS (
    SELECT order_id, order_state, customer_id, customer_zip_code, customer_city, customer_state,
        payment_sequential, payment_type, payment_installments,
        CAST(trunc(payment_value) AS INTEGER) AS payment_value
    FROM order_rows
),
dim_order_payment AS (
    SELECT CAST(row_number() OVER (ORDER BY order_id ASC NULLS FIRST, order_state ASC NULLS FIRST, customer_id ASC NULLS FIRST, customer_zip_code ASC NULLS FIRST, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST, payment_sequential ASC NULLS FIRST, payment_type ASC NULLS FIRST, payment_installments ASC NULLS FIRST, payment_value ASC NULLS FIRST) AS BIGINT) AS order_id_sk,
        *
    FROM order_rows_int
),
feedback_keys AS (
    SELECT DISTINCT r.order_id, d.feedback_sk,
        CAST(year(r.sent_ts) * 10000 + month(r.sent_ts) * 100 + day(r.sent_ts) AS INTEGER) AS feedback_form_sent_date,
        CAST(year(r.answer_ts) * 10000 + month(r.answer_ts) * 100 + day(r.answer_ts) AS INTEGER) AS feedback_answer_date
    FROM src_feedback r JOIN dim_feedback d ON d.feedback_id = r.feedback_id
),
line_keys AS (
    SELECT l.*, p.product_id_sk AS product_fk, s.seller_id_sk AS seller_fk
    FROM src_lines l
    LEFT JOIN dim_product p ON l.product_id = p.product_id
    LEFT JOIN dim_seller s ON l.seller_id = s.seller_id
),
line_rows AS (
    SELECT o.order_id, k.order_item_id, k.price, k.shipping_cost, k.product_fk, k.seller_fk,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(year(o.order_ts) * 10000 + month(o.order_ts) * 100 + day(o.order_ts) AS INTEGER) END AS order_date,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(year(o.approved_ts) * 10000 + month(o.approved_ts) * 100 + day(o.approved_ts) AS INTEGER) END AS order_approved_date,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(year(o.pickup_ts) * 10000 + month(o.pickup_ts) * 100 + day(o.pickup_ts) AS INTEGER) END AS pickup_date,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(year(o.delivered_ts) * 10000 + month(o.delivered_ts) * 100 + day(o.delivered_ts) AS INTEGER) END AS delivery_date,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(year(o.estimated_ts) * 10000 + month(o.estimated_ts) * 100 + day(o.estimated_ts) AS INTEGER) END AS estimated_date_delivery,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(year(k.limit_ts) * 10000 + month(k.limit_ts) * 100 + day(k.limit_ts) AS INTEGER) END AS pickup_limit_date,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(hour(o.order_ts) * 10000 + minute(o.order_ts) * 100 + second(o.order_ts) AS INTEGER) END AS order_time,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(hour(o.approved_ts) * 10000 + minute(o.approved_ts) * 100 + second(o.approved_ts) AS INTEGER) END AS order_approved_time,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(hour(o.pickup_ts) * 10000 + minute(o.pickup_ts) * 100 + second(o.pickup_ts) AS INTEGER) END AS pickup_time,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(hour(o.delivered_ts) * 10000 + minute(o.delivered_ts) * 100 + second(o.delivered_ts) AS INTEGER) END AS delivery_time,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(hour(o.estimated_ts) * 10000 + minute(o.estimated_ts) * 100 + second(o.estimated_ts) AS INTEGER) END AS estimated_time_delivery,
        CASE WHEN k.order_id IS NOT NULL THEN CAST(hour(k.limit_ts) * 10000 + minute(k.limit_ts) * 100 + second(k.limit_ts) AS INTEGER) END AS pickup_limit_time
    FROM src_orders o LEFT JOIN line_keys k ON o.order_id = k.order_id
),
order_keys AS (SELECT order_id, order_id_sk FROM dim_order_payment),
fact_rows AS (
    SELECT ll.*, fk.feedback_sk, fk.feedback_form_sent_date, fk.feedback_answer_date, od.order_id_sk
    FROM (SELECT DISTINCT * FROM line_rows) ll
    LEFT JOIN feedback_keys fk ON ll.order_id = fk.order_id
    LEFT JOIN order_keys od ON ll.order_id = od.order_id
),
fact_orders AS (
    SELECT CAST(coalesce(order_id_sk, 0) AS BIGINT) AS orderuser_fk, CAST(coalesce(order_item_id, 0) AS INTEGER) AS orderitem_id, CAST(coalesce(product_fk, 0) AS BIGINT) AS product_fk, CAST(coalesce(feedback_sk, 0) AS BIGINT) AS feedback_fk, CAST(coalesce(seller_fk, 0) AS BIGINT) AS seller_fk, CAST(coalesce(feedback_form_sent_date, 0) AS INTEGER) AS feedback_form_sent_date, CAST(coalesce(feedback_answer_date, 0) AS INTEGER) AS feedback_answer_date, CAST(coalesce(order_date, 0) AS INTEGER) AS order_date, CAST(coalesce(order_approved_date, 0) AS INTEGER) AS order_approved_date, CAST(coalesce(pickup_date, 0) AS INTEGER) AS pickup_date, CAST(coalesce(delivery_date, 0) AS INTEGER) AS delivery_date, CAST(coalesce(estimated_date_delivery, 0) AS INTEGER) AS estimated_date_delivery, CAST(coalesce(pickup_limit_date, 0) AS INTEGER) AS pickup_limit_date, CAST(coalesce(order_time, 0) AS INTEGER) AS order_time, CAST(coalesce(order_approved_time, 0) AS INTEGER) AS order_approved_time, CAST(coalesce(pickup_time, 0) AS INTEGER) AS pickup_time, CAST(coalesce(delivery_time, 0) AS INTEGER) AS delivery_time, CAST(coalesce(estimated_time_delivery, 0) AS INTEGER) AS estimated_time_delivery, CAST(coalesce(pickup_limit_time, 0) AS INTEGER) AS pickup_limit_time, CAST(coalesce(trunc(CASE WHEN isfinite(price) THEN price END), 0) AS INTEGER) AS price, CAST(coalesce(trunc(CASE WHEN isfinite(shipping_cost) THEN shipping_cost END), 0) AS INTEGER) AS shipping_cost FROM fact_rows
),
paired_rows AS (
    SELECT i.order_id, i.order_item_id, i.price, i.shipping_cost, p.product_fk, s.seller_fk,
        m.order_date, m.order_approved_date, m.pickup_date, m.delivery_date, m.estimated_date_delivery, m.pickup_limit_date, m.order_time, m.order_approved_time, m.pickup_time, m.delivery_time, m.estimated_time_delivery, m.pickup_limit_time
    FROM (SELECT DISTINCT order_id, order_item_id, price, shipping_cost FROM line_rows) i
    JOIN (SELECT DISTINCT order_id, product_fk FROM line_rows) p ON i.order_id = p.order_id
    JOIN (SELECT DISTINCT order_id, seller_fk FROM line_rows) s ON i.order_id = s.order_id
    JOIN (SELECT DISTINCT order_id, order_date, order_approved_date, pickup_date, delivery_date, estimated_date_delivery, pickup_limit_date, order_time, order_approved_time, pickup_time, delivery_time, estimated_time_delivery, pickup_limit_time FROM line_rows) m ON i.order_id = m.order_id
),
paired_fact_rows AS (
    SELECT pr.*, fk.feedback_sk, fk.feedback_form_sent_date, fk.feedback_answer_date, od.order_id_sk
    FROM paired_rows pr
    LEFT JOIN feedback_keys fk ON pr.order_id = fk.order_id
    LEFT JOIN order_keys od ON pr.order_id = od.order_id
),
fact_orders_order_paired AS (
    SELECT CAST(coalesce(order_id_sk, 0) AS BIGINT) AS orderuser_fk, CAST(coalesce(order_item_id, 0) AS INTEGER) AS orderitem_id, CAST(coalesce(product_fk, 0) AS BIGINT) AS product_fk, CAST(coalesce(feedback_sk, 0) AS BIGINT) AS feedback_fk, CAST(coalesce(seller_fk, 0) AS BIGINT) AS seller_fk, CAST(coalesce(feedback_form_sent_date, 0) AS INTEGER) AS feedback_form_sent_date, CAST(coalesce(feedback_answer_date, 0) AS INTEGER) AS feedback_answer_date, CAST(coalesce(order_date, 0) AS INTEGER) AS order_date, CAST(coalesce(order_approved_date, 0) AS INTEGER) AS order_approved_date, CAST(coalesce(pickup_date, 0) AS INTEGER) AS pickup_date, CAST(coalesce(delivery_date, 0) AS INTEGER) AS delivery_date, CAST(coalesce(estimated_date_delivery, 0) AS INTEGER) AS estimated_date_delivery, CAST(coalesce(pickup_limit_date, 0) AS INTEGER) AS pickup_limit_date, CAST(coalesce(order_time, 0) AS INTEGER) AS order_time, CAST(coalesce(order_approved_time, 0) AS INTEGER) AS order_approved_time, CAST(coalesce(pickup_time, 0) AS INTEGER) AS pickup_time, CAST(coalesce(delivery_time, 0) AS INTEGER) AS delivery_time, CAST(coalesce(estimated_time_delivery, 0) AS INTEGER) AS estimated_time_delivery, CAST(coalesce(pickup_limit_time, 0) AS INTEGER) AS pickup_limit_time, CAST(coalesce(trunc(CASE WHEN isfinite(price) THEN price END), 0) AS INTEGER) AS price, CAST(coalesce(trunc(CASE WHEN isfinite(shipping_cost) THEN shipping_cost END), 0) AS INTEGER) AS shipping_cost FROM paired_fact_rows
),
f_o AS (
    SELECT * FROM fact_orders f JOIN dim_order_payment o ON f.orderuser_fk = o.order_id_sk
)
