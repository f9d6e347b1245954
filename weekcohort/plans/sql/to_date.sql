-- Each booking's local time, order date and Monday week.
SELECT booking_code, date_local, CAST(date_local AS DATE) AS order_date,
       CAST(date_trunc('week', CAST(date_local AS DATE)) AS DATE) AS week_of
FROM bookings
