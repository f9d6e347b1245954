-- Weekly rollup where each order takes its outlet's brand and cuisine text valid at the order's instant.
WITH v AS ({{merchant_versions}}),
b AS (
    SELECT b.*, make_timestamptz(epoch_us(b.date_local) - CAST(c.utc_offset_minutes AS BIGINT) * 60000000) AS t
    FROM bookings b LEFT JOIN cities c ON b.city_id = c.city_id
    WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
      AND b.city_id = 10 AND b.booking_state_simple = 'COMPLETED'
)
SELECT b.passenger_id, b.city_name, v.business_name, v.primary_cuisine_names,
    CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS week_of,
    CAST(count(*) AS BIGINT) AS no_of_orders,
    sum(b.gross_merchandise_value / b.fx_one_usd) AS gmv_usd,
    sum(b.promo_expense / b.fx_one_usd) AS promo_expense_usd,
    min(CAST(b.date_local AS DATE)) AS min_date_local,
    max(CAST(b.date_local AS DATE)) AS max_date_local,
    CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS partition_date
FROM b LEFT JOIN v ON b.merchant_id = v.merchant_id
    AND (v.valid_from IS NULL OR v.valid_from <= b.t) AND (v.valid_to IS NULL OR v.valid_to > b.t)
GROUP BY 1, 2, 3, 4, 5
