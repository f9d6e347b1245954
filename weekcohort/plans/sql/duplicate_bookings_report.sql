-- Booking codes delivered more than once, with copies, distinct full rows and arrival range.
WITH copies AS (
    SELECT booking_code, CAST(count(*) AS BIGINT) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
    FROM bookings GROUP BY 1 HAVING count(*) > 1
),
distinct_rows AS (
    SELECT booking_code, CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM bookings) GROUP BY 1
)
SELECT c.booking_code, c.copies, d.distinct_rows, c.first_ingested_at, c.last_ingested_at
FROM copies c JOIN distinct_rows d ON c.booking_code = d.booking_code
