-- Outlets named by bookings but absent from the outlet snapshot.
SELECT b.merchant_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE b.booking_state_simple = 'COMPLETED') AS BIGINT) AS completed_rows,
       min(CAST(b.date_local AS DATE)) AS first_date, max(CAST(b.date_local AS DATE)) AS last_date,
       EXISTS (SELECT 1 FROM merchant_updates u WHERE u.merchant_id = b.merchant_id AND u.op = 'insert') AS in_feed
FROM bookings b
WHERE b.merchant_id IS NOT NULL AND b.merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY b.merchant_id
