-- Weekly cohorts of new customers and how many order again 0..12 weeks later.
WITH firsts AS (
    SELECT b.passenger_id, min(CAST(b.date_local AS DATE)) AS first_date
    FROM bookings b JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
    WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-10-26'
    GROUP BY 1
),
cohort AS (SELECT passenger_id, CAST(date_trunc('week', first_date) AS DATE) AS cohort_week FROM firsts),
sizes AS (SELECT cohort_week, CAST(count(*) AS BIGINT) AS cohort_size FROM cohort GROUP BY 1),
grid AS (
    SELECT cohort_week, cohort_size, CAST(ws AS INTEGER) AS weeks_since
    FROM sizes, range(0, 13) t(ws)
    WHERE cohort_week + CAST(7 * ws + 6 AS INTEGER) <= DATE '2025-10-26'
),
returns AS (
    SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE)) / 7 AS INTEGER) AS weeks_since,
           count(DISTINCT c.passenger_id) AS retained
    FROM cohort c JOIN bookings b ON b.passenger_id = c.passenger_id
    WHERE b.booking_state_simple = 'COMPLETED' AND b.date_local IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM first_bookings f WHERE f.passenger_id = b.passenger_id AND f.first_booking_code = b.booking_code)
    GROUP BY 1, 2
)
SELECT g.cohort_week, g.weeks_since, g.cohort_size, CAST(coalesce(r.retained, 0) AS BIGINT) AS retained,
       coalesce(r.retained, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN returns r ON g.cohort_week = r.cohort_week AND g.weeks_since = r.weeks_since
