-- Each order copied to the 28 days from its own on; distinct customers per brand and day.
SELECT m.business_name, CAST(d.day AS DATE) AS day, count(DISTINCT b.passenger_id) AS active_customers
FROM bookings b
LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
JOIN generate_series(DATE '2025-03-30', DATE '2025-10-26', INTERVAL 1 DAY) d(day)
    ON CAST(b.date_local AS DATE) BETWEEN CAST(d.day AS DATE) - 27 AND CAST(d.day AS DATE)
WHERE b.city_id = 10 AND b.booking_state_simple = 'COMPLETED' AND b.passenger_id IS NOT NULL
  AND CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-26'
GROUP BY 1, 2
