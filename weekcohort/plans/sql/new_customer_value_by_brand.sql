-- What customers whose first order falls in 2025-03-03..2025-08-04 order in their first 28, 56 and 84 days.
WITH firsts AS (
    SELECT b.passenger_id, CAST(b.date_local AS DATE) AS since, m.business_name
    FROM bookings b LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
    WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-08-04'
      AND EXISTS (SELECT 1 FROM first_bookings f WHERE f.passenger_id = b.passenger_id AND f.first_booking_code = b.booking_code)
    QUALIFY row_number() OVER (PARTITION BY b.passenger_id ORDER BY b.date_local, b.merchant_id NULLS LAST) = 1
),
horizons AS (SELECT unnest([28, 56, 84]) AS h)
SELECT f.business_name, CAST(h.h AS INT) AS horizon_days, count(DISTINCT f.passenger_id) AS new_customers, count(b.booking_code) AS orders,
    sum(b.gross_merchandise_value / b.fx_one_usd) AS gmv_usd, sum(b.promo_expense / b.fx_one_usd) AS promo_expense_usd
FROM firsts f CROSS JOIN horizons h
LEFT JOIN bookings b ON b.passenger_id = f.passenger_id AND b.booking_state_simple = 'COMPLETED'
    AND CAST(b.date_local AS DATE) BETWEEN f.since AND f.since + h.h - 1
GROUP BY 1, 2
