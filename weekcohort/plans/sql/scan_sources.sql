-- The bookings table as stored.
SELECT * FROM bookings
