-- Pairs labelled as not found in eight weeks, by what came before.
WITH rollup AS ({{rollup}}),
unknown AS (
    SELECT DISTINCT passenger_id, business_name, week_of FROM ({{customer_label_history}})
    WHERE pax_label = 'Not Found in past 8 weeks' AND passenger_id IS NOT NULL AND business_name IS NOT NULL
),
first_orders AS (
    SELECT DISTINCT b.passenger_id, CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS week_of
    FROM bookings b JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
),
reasons AS (
    SELECT u.business_name, u.week_of,
        CASE
            WHEN EXISTS (SELECT 1 FROM rollup r WHERE r.passenger_id = u.passenger_id AND r.business_name = u.business_name AND r.week_of < u.week_of - 56) THEN 'returned'
            WHEN EXISTS (SELECT 1 FROM first_orders f WHERE f.passenger_id = u.passenger_id AND f.week_of = u.week_of) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM rollup r WHERE r.passenger_id = u.passenger_id AND r.week_of < u.week_of) THEN 'other'
            ELSE 'none'
        END AS reason
    FROM unknown u
)
SELECT business_name, week_of, count(*) AS unknown_pax,
    count(*) FILTER (reason = 'returned') AS returned_pax,
    count(*) FILTER (reason = 'new') AS new_customer_pax,
    count(*) FILTER (reason = 'other') AS other_brand_pax,
    count(*) FILTER (reason = 'none') AS no_history_pax
FROM reasons GROUP BY 1, 2
