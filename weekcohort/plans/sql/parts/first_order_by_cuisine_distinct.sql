-- First platform bookings of week 2025-06-02, once per distinct stripped tag of the outlet.
SELECT b.passenger_id, cuisine, DATE '2025-06-02' AS week_of, 1 AS first_gf_indicator
FROM bookings b
JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
JOIN merchants m ON b.merchant_id = m.merchant_id,
     unnest(list_distinct(list_transform(string_split(m.primary_cuisine_names, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')))) AS u(cuisine)
WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-06-02' AND DATE '2025-06-08'
  AND m.primary_cuisine_names IS NOT NULL
