-- Brand weeks at each booking's own rate and at the median rate of its currency and day.
WITH medians AS (
    SELECT c.currency_code, CAST(b.date_local AS DATE) AS day, median(b.fx_one_usd) AS rate
    FROM bookings b JOIN cities c USING (city_id)
    WHERE b.fx_one_usd > 0 AND CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
    GROUP BY 1, 2
),
made AS (
    SELECT b.*, CAST(b.date_local AS DATE) AS day, c.currency_code, m.business_name
    FROM bookings b LEFT JOIN cities c USING (city_id) LEFT JOIN merchants m USING (merchant_id)
    WHERE b.city_id = 10 AND b.booking_state_simple = 'COMPLETED' AND CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
),
days AS (SELECT DISTINCT currency_code, day FROM made),
rates AS (
    SELECT currency_code, day, coalesce(
        (SELECT arg_max(r.rate, r.day) FROM medians r WHERE r.currency_code = d.currency_code AND r.day <= d.day),
        (SELECT arg_min(r.rate, r.day) FROM medians r WHERE r.currency_code = d.currency_code AND r.day > d.day)) AS rate
    FROM days d
)
SELECT business_name, CAST(date_trunc('week', day) AS DATE) AS week_of, count(*) AS orders,
    sum(gross_merchandise_value / fx_one_usd) AS reported_gmv_usd, sum(promo_expense / fx_one_usd) AS reported_promo_expense_usd,
    sum(gross_merchandise_value / rate) AS gmv_usd, sum(promo_expense / rate) AS promo_expense_usd
FROM made LEFT JOIN rates USING (currency_code, day) GROUP BY 1, 2
