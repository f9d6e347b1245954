-- All known and new first and last bookings of a customer, ranked by time from both ends.
WITH candidates AS (
    SELECT passenger_id, first_booking_code AS code, first_booking_local AS t FROM first_bookings
    UNION ALL SELECT passenger_id, last_booking_code, last_booking_local FROM first_bookings
    UNION ALL
    SELECT passenger_id, booking_code, date_local FROM bookings
    WHERE passenger_id IS NOT NULL AND booking_state_simple = 'COMPLETED' AND date_local >= TIMESTAMP '2000-01-01'
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY passenger_id ORDER BY code IS NULL, t ASC NULLS LAST, code) AS from_start,
        row_number() OVER (PARTITION BY passenger_id ORDER BY code IS NULL, t DESC NULLS LAST, code) AS from_end
    FROM candidates
)
SELECT
    a.passenger_id,
    a.code AS first_booking_code,
    CASE WHEN a.code IS NOT NULL THEN a.t END AS first_booking_local,
    b.code AS last_booking_code,
    CASE WHEN b.code IS NOT NULL THEN b.t END AS last_booking_local
FROM ranked a JOIN ranked b ON a.passenger_id = b.passenger_id AND a.from_start = 1 AND b.from_end = 1
