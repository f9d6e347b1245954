-- Completed orders, customers, USD GMV and promotion per city and week, 2025-03-03..2025-10-26.
SELECT city_id, CAST(date_trunc('week', CAST(date_local AS DATE)) AS DATE) AS week_of,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT passenger_id) AS BIGINT) AS customers,
       sum(gross_merchandise_value / fx_one_usd) AS gmv_usd, sum(promo_expense / fx_one_usd) AS promo_expense_usd
FROM bookings
WHERE booking_state_simple = 'COMPLETED' AND CAST(date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-26'
GROUP BY 1, 2
