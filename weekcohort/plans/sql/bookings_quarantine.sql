-- Bookings rejected by ingest, with the first rule each breaks.
SELECT * FROM (
    SELECT *,
        CASE
            WHEN date_local IS NULL THEN 'missing_date'
            WHEN date_local < TIMESTAMP '2000-01-01 00:00:00' THEN 'bad_date'
            WHEN passenger_id IS NULL THEN 'missing_passenger'
        END AS reason
    FROM bookings
) WHERE reason IS NOT NULL
