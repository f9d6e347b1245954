-- Every column of the five input tables with its declared type, row count and NULL count.
SELECT 'bookings' AS table_name, 'booking_code' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(booking_code) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'passenger_id' AS column_name, 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(passenger_id) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'merchant_id' AS column_name, 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_id) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'date_local' AS column_name, 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(date_local) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'city_id' AS column_name, 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(city_id) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'city_name' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(city_name) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'booking_state_simple' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(booking_state_simple) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'gross_merchandise_value' AS column_name, 'double' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(gross_merchandise_value) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'promo_expense' AS column_name, 'double' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(promo_expense) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'fx_one_usd' AS column_name, 'double' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(fx_one_usd) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'bookings' AS table_name, 'ingested_at' AS column_name, 'timestamp' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ingested_at) AS BIGINT) AS null_rows, true AS ok FROM bookings
UNION ALL
SELECT 'merchants' AS table_name, 'merchant_id' AS column_name, 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_id) AS BIGINT) AS null_rows, true AS ok FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'business_name' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_name) AS BIGINT) AS null_rows, true AS ok FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'outlet_name' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(outlet_name) AS BIGINT) AS null_rows, true AS ok FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'primary_cuisine_names' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(primary_cuisine_names) AS BIGINT) AS null_rows, true AS ok FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'city_id' AS column_name, 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(city_id) AS BIGINT) AS null_rows, true AS ok FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'created_at' AS column_name, 'timestamp' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(created_at) AS BIGINT) AS null_rows, true AS ok FROM merchants
UNION ALL
SELECT 'first_bookings' AS table_name, 'passenger_id' AS column_name, 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(passenger_id) AS BIGINT) AS null_rows, true AS ok FROM first_bookings
UNION ALL
SELECT 'first_bookings' AS table_name, 'first_booking_code' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(first_booking_code) AS BIGINT) AS null_rows, true AS ok FROM first_bookings
UNION ALL
SELECT 'first_bookings' AS table_name, 'first_booking_local' AS column_name, 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(first_booking_local) AS BIGINT) AS null_rows, true AS ok FROM first_bookings
UNION ALL
SELECT 'first_bookings' AS table_name, 'last_booking_code' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(last_booking_code) AS BIGINT) AS null_rows, true AS ok FROM first_bookings
UNION ALL
SELECT 'first_bookings' AS table_name, 'last_booking_local' AS column_name, 'timestamp_ntz' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(last_booking_local) AS BIGINT) AS null_rows, true AS ok FROM first_bookings
UNION ALL
SELECT 'merchant_updates' AS table_name, 'change_id' AS column_name, 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(change_id) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'merchant_updates' AS table_name, 'merchant_id' AS column_name, 'bigint' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_id) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'merchant_updates' AS table_name, 'op' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(op) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'merchant_updates' AS table_name, 'business_name' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(business_name) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'merchant_updates' AS table_name, 'outlet_name' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(outlet_name) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'merchant_updates' AS table_name, 'primary_cuisine_names' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(primary_cuisine_names) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'merchant_updates' AS table_name, 'city_id' AS column_name, 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(city_id) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'merchant_updates' AS table_name, 'changed_at' AS column_name, 'timestamp' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(changed_at) AS BIGINT) AS null_rows, true AS ok FROM merchant_updates
UNION ALL
SELECT 'cities' AS table_name, 'city_id' AS column_name, 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(city_id) AS BIGINT) AS null_rows, true AS ok FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'city_name' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(city_name) AS BIGINT) AS null_rows, true AS ok FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'country_code' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(country_code) AS BIGINT) AS null_rows, true AS ok FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'currency_code' AS column_name, 'string' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(currency_code) AS BIGINT) AS null_rows, true AS ok FROM cities
UNION ALL
SELECT 'cities' AS table_name, 'utc_offset_minutes' AS column_name, 'int' AS spark_type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(utc_offset_minutes) AS BIGINT) AS null_rows, true AS ok FROM cities
