-- Outlets whose brand differs between the snapshot and the dimension as of 2025-10-27 00:00 UTC.
WITH changes AS (
    SELECT DISTINCT ON (change_id) * FROM merchant_updates WHERE changed_at <= TIMESTAMPTZ '2025-10-27 00:00:00+00'
),
last AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY changed_at DESC, change_id DESC) = 1
),
orders AS (
    SELECT merchant_id, CAST(count(*) AS BIGINT) AS rollup_orders FROM bookings
    WHERE CAST(date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
      AND city_id = 10 AND booking_state_simple = 'COMPLETED'
    GROUP BY 1
)
SELECT m.merchant_id, m.business_name AS business_name_before, l.business_name AS business_name_after,
       coalesce(o.rollup_orders, 0) AS rollup_orders
FROM merchants m
JOIN last l ON m.merchant_id = l.merchant_id AND l.op <> 'delete'
LEFT JOIN orders o ON m.merchant_id = o.merchant_id
WHERE m.business_name IS DISTINCT FROM l.business_name
