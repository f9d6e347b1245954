-- The five brands with most first-time platform customers in each week 2025-03-03..2025-10-20.
WITH firsts AS (
    SELECT CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS week_of, m.business_name, b.passenger_id
    FROM bookings b
    JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
    JOIN merchants m ON b.merchant_id = m.merchant_id
    WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-26' AND m.business_name IS NOT NULL
),
counts AS (SELECT week_of, business_name, CAST(count(DISTINCT passenger_id) AS BIGINT) AS new_customers FROM firsts GROUP BY 1, 2)
SELECT week_of, CAST(rank AS INTEGER) AS rank, business_name, new_customers FROM (
    SELECT *, row_number() OVER (PARTITION BY week_of ORDER BY new_customers DESC, business_name ASC) AS rank FROM counts
) WHERE rank <= 5
