-- Per order week: counts of each data defect that affects the weekly reports.
SELECT CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS week_of,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE b.passenger_id IS NULL) AS BIGINT) AS null_passenger,
    CAST(count(*) FILTER (WHERE b.merchant_id IS NULL) AS BIGINT) AS null_merchant,
    CAST(count(*) FILTER (WHERE b.merchant_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = b.merchant_id)) AS BIGINT) AS unknown_merchant,
    CAST(count(*) FILTER (WHERE b.booking_state_simple IS NULL OR b.booking_state_simple NOT IN ('COMPLETED', 'CANCELLED', 'FAILED', 'UNALLOCATED')) AS BIGINT) AS odd_state,
    CAST(count(*) FILTER (WHERE b.gross_merchandise_value IS NULL OR b.fx_one_usd IS NULL) AS BIGINT) AS null_amount,
    CAST(count(*) FILTER (WHERE b.city_name IS NULL OR c.city_name IS NULL OR b.city_name <> c.city_name) AS BIGINT) AS city_name_mismatch
FROM bookings b LEFT JOIN cities c ON b.city_id = c.city_id
GROUP BY 1
