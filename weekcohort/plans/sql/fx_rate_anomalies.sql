-- Bookings whose rate is more than 5% away from the median rate of their city and day.
WITH rated AS (
    SELECT booking_code, city_id, CAST(date_local AS DATE) AS order_date, fx_one_usd
    FROM bookings WHERE fx_one_usd IS NOT NULL AND date_local IS NOT NULL
),
medians AS (SELECT city_id, order_date, median(fx_one_usd) AS median_fx FROM rated GROUP BY 1, 2)
SELECT r.booking_code, r.city_id, r.order_date, r.fx_one_usd, m.median_fx
FROM rated r JOIN medians m ON r.city_id = m.city_id AND r.order_date = m.order_date
WHERE r.fx_one_usd / m.median_fx > 1.05 OR r.fx_one_usd / m.median_fx < 0.95
