-- Weekly rollup of completed orders of every city, 2025-03-03 through the Monday after the week of 2025-10-20.
SELECT
    b.passenger_id,
    b.city_name,
    m.business_name,
    m.primary_cuisine_names,
    CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS week_of,
    CAST(count(*) AS BIGINT) AS no_of_orders,
    sum(b.gross_merchandise_value / b.fx_one_usd) AS gmv_usd,
    sum(b.promo_expense / b.fx_one_usd) AS promo_expense_usd,
    min(CAST(b.date_local AS DATE)) AS min_date_local,
    max(CAST(b.date_local AS DATE)) AS max_date_local,
    CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS partition_date
FROM bookings b
LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
WHERE CAST(b.date_local AS DATE) >= DATE '2025-03-03'
  AND CAST(b.date_local AS DATE) <= DATE '2025-10-27'
  AND b.booking_state_simple = 'COMPLETED'
GROUP BY 1, 2, 3, 4, 5
