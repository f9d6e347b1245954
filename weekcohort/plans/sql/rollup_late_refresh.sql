-- Weeks rewritten because qualifying bookings arrived after 2025-07-01 00:00 UTC.
WITH late AS (
    SELECT CAST(date_trunc('week', CAST(date_local AS DATE)) AS DATE) AS week_of, CAST(count(*) AS BIGINT) AS late_rows
    FROM bookings
    WHERE CAST(date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-27'
      AND city_id = 10 AND booking_state_simple = 'COMPLETED'
      AND ingested_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY 1
),
r AS (SELECT week_of, CAST(count(*) AS BIGINT) AS rollup_rows FROM ({{rollup}}) GROUP BY 1)
SELECT late.week_of, late.late_rows, coalesce(r.rollup_rows, 0) AS rollup_rows
FROM late LEFT JOIN r ON late.week_of = r.week_of
