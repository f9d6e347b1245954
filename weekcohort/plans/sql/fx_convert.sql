-- Each booking's amounts in US dollars.
SELECT booking_code, gross_merchandise_value / fx_one_usd AS gmv_usd, promo_expense / fx_one_usd AS promo_expense_usd FROM bookings
