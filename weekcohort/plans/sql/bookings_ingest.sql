-- Bookings usable for weekly reporting: a date on or after 2000-01-01 and a customer.
SELECT * FROM bookings
WHERE date_local IS NOT NULL AND date_local >= TIMESTAMP '2000-01-01 00:00:00' AND passenger_id IS NOT NULL
