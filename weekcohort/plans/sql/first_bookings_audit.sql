-- Issues of the first-booking milestone table per customer.
WITH per_customer AS (SELECT passenger_id, CAST(count(*) AS BIGINT) AS rows_in_table FROM first_bookings GROUP BY 1),
issues AS (
    SELECT passenger_id, 'repeated_row' AS issue FROM per_customer WHERE rows_in_table > 1
    UNION
    SELECT passenger_id, 'missing_code' FROM first_bookings WHERE first_booking_code IS NULL
    UNION
    SELECT f.passenger_id, 'code_not_found' FROM first_bookings f
    WHERE f.first_booking_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_code = f.first_booking_code)
    UNION
    SELECT f.passenger_id, 'other_customer' FROM first_bookings f
    WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.booking_code = f.first_booking_code)
      AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_code = f.first_booking_code AND b.passenger_id = f.passenger_id)
    UNION
    SELECT f.passenger_id, 'not_completed' FROM first_bookings f
    WHERE EXISTS (SELECT 1 FROM bookings b WHERE b.booking_code = f.first_booking_code AND b.passenger_id = f.passenger_id)
      AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_code = f.first_booking_code AND b.passenger_id = f.passenger_id
                      AND b.booking_state_simple = 'COMPLETED')
)
SELECT i.passenger_id, i.issue, p.rows_in_table FROM issues i JOIN per_customer p ON i.passenger_id = p.passenger_id
