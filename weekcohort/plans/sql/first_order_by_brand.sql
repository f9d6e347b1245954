-- First platform bookings dated in week 2025-06-02, any city and state, with the outlet's brand.
SELECT b.passenger_id, m.business_name, DATE '2025-06-02' AS week_of, 1 AS first_gf_indicator
FROM bookings b
JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-06-02' AND DATE '2025-06-08'
