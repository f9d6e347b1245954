-- Qualifying bookings per week against the rollup's sums, weeks 2025-03-03..2025-10-27.
WITH src AS (
    SELECT CAST(date_trunc('week', CAST(date_local AS DATE)) AS DATE) AS week_of,
           CAST(count(*) AS BIGINT) AS booking_rows,
           sum(gross_merchandise_value / fx_one_usd) AS booking_gmv_usd
    FROM bookings
    WHERE CAST(date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
      AND city_id = 10 AND booking_state_simple = 'COMPLETED'
    GROUP BY 1
),
r AS (SELECT week_of, CAST(sum(no_of_orders) AS BIGINT) AS rollup_orders, sum(gmv_usd) AS rollup_gmv_usd FROM ({{rollup}}) GROUP BY 1)
SELECT src.week_of, booking_rows, rollup_orders, booking_gmv_usd, rollup_gmv_usd,
       booking_rows = rollup_orders
       AND ((booking_gmv_usd IS NULL AND rollup_gmv_usd IS NULL)
            OR abs(booking_gmv_usd - rollup_gmv_usd) <= 1e-6 * greatest(abs(booking_gmv_usd), abs(rollup_gmv_usd))) AS matches
FROM src JOIN r ON src.week_of = r.week_of
