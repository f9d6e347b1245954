-- First platform bookings of week 2025-06-02, one row per cuisine tag occurrence of the outlet.
SELECT passenger_id, cuisine, DATE '2025-06-02' AS week_of, 1 AS first_gf_indicator
FROM (
    SELECT b.passenger_id, unnest(string_split(m.primary_cuisine_names, ',')) AS piece
    FROM bookings b
    JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
    JOIN merchants m ON b.merchant_id = m.merchant_id
    WHERE CAST(b.date_local AS DATE) BETWEEN DATE '2025-06-02' AND DATE '2025-06-08'
      AND m.primary_cuisine_names IS NOT NULL
) t, LATERAL (SELECT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS cuisine)
