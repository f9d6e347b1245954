-- First and last qualifying order date per customer over the history.
SELECT passenger_id, min(CAST(date_local AS DATE)) AS first_date, max(CAST(date_local AS DATE)) AS last_date
FROM bookings
WHERE CAST(date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
  AND city_id = 10 AND booking_state_simple = 'COMPLETED'
GROUP BY 1
