-- Bookings dated 2025-03-03 through 2025-10-27, both days whole.
SELECT * FROM bookings WHERE CAST(date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
