-- The latest delivered copy of each booking code; ties go to the copy sorting last in column order.
SELECT booking_code, passenger_id, merchant_id, date_local, city_id, city_name, booking_state_simple,
       gross_merchandise_value, promo_expense, fx_one_usd, ingested_at
FROM bookings
QUALIFY row_number() OVER (
    PARTITION BY booking_code
    ORDER BY ingested_at DESC, passenger_id DESC NULLS LAST, merchant_id DESC NULLS LAST, date_local DESC NULLS LAST,
             city_id DESC NULLS LAST, city_name DESC NULLS LAST, booking_state_simple DESC NULLS LAST,
             gross_merchandise_value DESC NULLS LAST, promo_expense DESC NULLS LAST, fx_one_usd DESC NULLS LAST
) = 1
