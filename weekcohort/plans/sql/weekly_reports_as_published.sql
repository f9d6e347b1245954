-- Brand lifecycle of each report week from the bookings that had arrived by the Monday after it, 00:00 UTC.
WITH weeks AS (SELECT CAST(w AS DATE) AS w FROM generate_series(DATE '2025-04-28', DATE '2025-10-20', INTERVAL 7 DAY) t(w)),
visible AS (
    SELECT weeks.w, b.*, CAST(b.date_local AS DATE) AS day, m.business_name
    FROM weeks
    JOIN bookings b ON CAST(b.date_local AS DATE) BETWEEN weeks.w - 56 AND weeks.w + 6
        AND epoch_us(b.ingested_at) <= epoch_us(CAST(weeks.w + 7 AS TIMESTAMP))
    LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
),
orders AS (SELECT * FROM visible WHERE city_id = 10 AND booking_state_simple = 'COMPLETED'),
cohort AS (
    SELECT v.w, v.passenger_id, v.business_name, count(*) AS k
    FROM visible v JOIN first_bookings f ON v.passenger_id = f.passenger_id AND v.booking_code = f.first_booking_code
    WHERE v.day >= v.w
    GROUP BY 1, 2, 3
),
past AS (SELECT w, passenger_id, business_name, max(day) AS last_day FROM orders WHERE day < w GROUP BY 1, 2, 3),
now AS (
    SELECT w, passenger_id, business_name, count(*) AS orders, sum(gross_merchandise_value / fx_one_usd) AS gmv, sum(promo_expense / fx_one_usd) AS promo
    FROM orders WHERE day >= w GROUP BY 1, 2, 3
),
pairs AS (
    SELECT n.w, n.passenger_id, n.business_name,
        CASE WHEN c.k > 0 THEN 'f' WHEN p.last_day IS NULL THEN 'u' WHEN n.w - p.last_day <= 28 THEN 'a' ELSE 'r' END AS label,
        n.orders * coalesce(c.k * c.k, 1) AS orders, n.gmv * coalesce(c.k * c.k, 1) AS gmv, n.promo * coalesce(c.k * c.k, 1) AS promo
    FROM now n
    LEFT JOIN cohort c ON c.w = n.w AND c.passenger_id = n.passenger_id AND c.business_name = n.business_name
    LEFT JOIN past p ON p.w = n.w AND p.passenger_id = n.passenger_id AND p.business_name = n.business_name
)
SELECT business_name, w AS week_of, count(DISTINCT passenger_id) AS distinct_pax_id,
    count(*) FILTER (label = 'f') AS first_gf_order_pax,
    count(*) FILTER (label = 'a') AS active_pax,
    count(*) FILTER (label = 'r') AS ressurrected_pax,
    count(*) FILTER (label = 'u') AS unknown_pax,
    CAST(sum(if(label = 'f', orders, 0)) AS BIGINT) AS first_gf_order_current_no_of_orders,
    CAST(sum(if(label = 'a', orders, 0)) AS BIGINT) AS active_current_no_of_orders,
    CAST(sum(if(label = 'r', orders, 0)) AS BIGINT) AS ressurrected_current_no_of_orders,
    CAST(sum(if(label = 'u', orders, 0)) AS BIGINT) AS unknown_current_no_of_orders,
    sum(if(label = 'f', gmv, 0)) AS first_gf_order_current_gmv_usd,
    sum(if(label = 'a', gmv, 0)) AS active_current_gmv_usd,
    sum(if(label = 'r', gmv, 0)) AS ressurrected_current_gmv_usd,
    sum(if(label = 'u', gmv, 0)) AS unknown_current_gmv_usd,
    sum(if(label = 'f', promo, 0)) AS first_gf_order_current_promo_expense_usd,
    sum(if(label = 'a', promo, 0)) AS active_current_promo_expense_usd,
    sum(if(label = 'r', promo, 0)) AS ressurrected_current_promo_expense_usd,
    sum(if(label = 'u', promo, 0)) AS unknown_current_promo_expense_usd,
    w AS partition_date
FROM pairs GROUP BY business_name, w
