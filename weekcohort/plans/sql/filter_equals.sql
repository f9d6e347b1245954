-- Bookings of city 10 whose state is exactly COMPLETED.
SELECT * FROM bookings WHERE city_id = 10 AND booking_state_simple = 'COMPLETED'
