-- Customers of outlets that opened after the snapshot, by what they had ordered before their first day there.
WITH opened AS (
    SELECT merchant_id, arg_min(struct_pack(n := business_name), (changed_at, change_id)).n AS business_name
    FROM merchant_updates WHERE op = 'insert' AND merchant_id NOT IN (SELECT merchant_id FROM merchants) GROUP BY 1
),
outlets AS (SELECT merchant_id, business_name FROM merchants UNION ALL SELECT * FROM opened),
orders AS (
    SELECT DISTINCT b.passenger_id, b.merchant_id, CAST(b.date_local AS DATE) AS day, o.business_name
    FROM bookings b LEFT JOIN outlets o USING (merchant_id)
    WHERE b.booking_state_simple = 'COMPLETED' AND b.passenger_id IS NOT NULL AND b.date_local >= DATE '2025-03-03'
),
came AS (
    SELECT o.merchant_id, o.business_name, o.passenger_id, min(o.day) AS since
    FROM orders o WHERE o.merchant_id IN (SELECT merchant_id FROM opened) GROUP BY 1, 2, 3
),
classed AS (
    SELECT c.*,
        EXISTS (SELECT 1 FROM orders o WHERE o.passenger_id = c.passenger_id AND o.business_name = c.business_name AND o.day < c.since) AS same_brand,
        EXISTS (SELECT 1 FROM orders o WHERE o.passenger_id = c.passenger_id AND o.day < c.since)
            OR EXISTS (SELECT 1 FROM first_bookings f WHERE f.passenger_id = c.passenger_id AND CAST(f.first_booking_local AS DATE) < c.since) AS earlier
    FROM came c
)
SELECT merchant_id, business_name, min(since) AS first_order_date, count(*) AS customers,
    count(*) FILTER (same_brand) AS same_brand_customers,
    count(*) FILTER (NOT same_brand AND earlier) AS other_customers,
    count(*) FILTER (NOT same_brand AND NOT earlier) AS first_time_customers
FROM classed GROUP BY 1, 2
