-- Every booking with its outlet's brand and cuisine text.
SELECT b.merchant_id, b.booking_code, b.passenger_id, b.date_local, b.city_id, b.city_name, b.booking_state_simple,
       b.gross_merchandise_value, b.promo_expense, b.fx_one_usd, b.ingested_at, m.business_name, m.primary_cuisine_names
FROM bookings b LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
