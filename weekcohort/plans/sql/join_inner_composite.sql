-- Bookings matching a first-booking row on customer and code.
SELECT b.passenger_id, b.booking_code, b.merchant_id, b.date_local
FROM bookings b JOIN first_bookings f ON b.passenger_id = f.passenger_id AND b.booking_code = f.first_booking_code
