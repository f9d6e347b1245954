-- Rows of every table and week that held a customer without bookings since 2025-04-28, before and after the erasure.
WITH erased AS (
    SELECT passenger_id FROM (SELECT passenger_id FROM bookings UNION SELECT passenger_id FROM first_bookings)
    WHERE passenger_id IS NOT NULL
        AND passenger_id NOT IN (SELECT passenger_id FROM bookings WHERE passenger_id IS NOT NULL AND date_local >= DATE '2025-04-28')
),
held AS (
    SELECT 'bookings' AS table_name, CAST(date_trunc('week', CAST(b.date_local AS DATE)) AS DATE) AS partition_date,
        count(DISTINCT e.passenger_id) AS erased_customers, count(*) AS rows_before, count(*) AS rows_after
    FROM bookings b LEFT JOIN erased e USING (passenger_id) GROUP BY 1, 2
    UNION ALL
    SELECT 'weekly_rollup', week_of, count(DISTINCT e.passenger_id), count(*),
        count(DISTINCT struct_pack(p := if(e.passenger_id IS NULL, r.passenger_id, NULL), c := city_name, b := business_name, t := primary_cuisine_names))
    FROM ({{rollup}}) r LEFT JOIN erased e ON e.passenger_id = r.passenger_id GROUP BY 1, 2
    UNION ALL
    SELECT 'first_bookings', NULL, count(DISTINCT e.passenger_id), count(*), count(*) - count(e.passenger_id)
    FROM first_bookings f LEFT JOIN erased e USING (passenger_id)
)
SELECT * FROM held WHERE erased_customers > 0
