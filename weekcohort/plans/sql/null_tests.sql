-- Each booking with whether its outlet id has a row in the outlet snapshot.
SELECT b.booking_code, b.merchant_id, m.merchant_id IS NOT NULL AS matched
FROM bookings b LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
