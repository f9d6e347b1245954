-- Per brand: first-order customers (first orders 2025-03-03..2025-09-28) who reordered there within 28 days.
WITH firsts AS (
    SELECT DISTINCT b.passenger_id, m.business_name, b.booking_code, CAST(b.date_local AS DATE) AS first_date
    FROM bookings b
    JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
    JOIN merchants m ON b.merchant_id = m.merchant_id
    WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-09-28' AND m.business_name IS NOT NULL
),
flags AS (
    SELECT fi.passenger_id, fi.business_name,
           bool_or(EXISTS (
               SELECT 1 FROM bookings b JOIN merchants m ON b.merchant_id = m.merchant_id
               WHERE b.passenger_id = fi.passenger_id AND m.business_name = fi.business_name
                 AND b.booking_state_simple = 'COMPLETED' AND b.booking_code <> fi.booking_code
                 AND date_diff('day', fi.first_date, CAST(b.date_local AS DATE)) BETWEEN 1 AND 28
           )) AS reordered
    FROM firsts fi GROUP BY 1, 2
)
SELECT business_name, CAST(count(*) AS BIGINT) AS first_order_customers,
       CAST(count(*) FILTER (WHERE reordered) AS BIGINT) AS reordered_customers,
       count(*) FILTER (WHERE reordered) / count(*) AS reorder_rate
FROM flags GROUP BY 1
