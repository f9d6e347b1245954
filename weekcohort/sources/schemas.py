"""Declared schemas of the input tables.

Every column is nullable in the files; the types below are what Spark reads.
``date_local`` is the order's wall-clock time in its city (``timestamp_ntz``);
``*_at`` columns are UTC instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, data_type, True) for name, data_type in fields])


BOOKINGS = _schema(
    ("booking_code", T.StringType()),
    ("passenger_id", T.LongType()),
    ("merchant_id", T.LongType()),
    ("date_local", T.TimestampNTZType()),
    ("city_id", T.IntegerType()),
    ("city_name", T.StringType()),
    ("booking_state_simple", T.StringType()),
    ("gross_merchandise_value", T.DoubleType()),
    ("promo_expense", T.DoubleType()),
    ("fx_one_usd", T.DoubleType()),
    ("ingested_at", T.TimestampType()),
)

MERCHANTS = _schema(
    ("merchant_id", T.LongType()),
    ("business_name", T.StringType()),
    ("outlet_name", T.StringType()),
    ("primary_cuisine_names", T.StringType()),
    ("city_id", T.IntegerType()),
    ("created_at", T.TimestampType()),
)

FIRST_BOOKINGS = _schema(
    ("passenger_id", T.LongType()),
    ("first_booking_code", T.StringType()),
    ("first_booking_local", T.TimestampNTZType()),
    ("last_booking_code", T.StringType()),
    ("last_booking_local", T.TimestampNTZType()),
)

MERCHANT_UPDATES = _schema(
    ("change_id", T.LongType()),
    ("merchant_id", T.LongType()),
    ("op", T.StringType()),
    ("business_name", T.StringType()),
    ("outlet_name", T.StringType()),
    ("primary_cuisine_names", T.StringType()),
    ("city_id", T.IntegerType()),
    ("changed_at", T.TimestampType()),
)

CITIES = _schema(
    ("city_id", T.IntegerType()),
    ("city_name", T.StringType()),
    ("country_code", T.StringType()),
    ("currency_code", T.StringType()),
    ("utc_offset_minutes", T.IntegerType()),
)

SOURCES: dict[str, T.StructType] = {
    "bookings": BOOKINGS,
    "merchants": MERCHANTS,
    "first_bookings": FIRST_BOOKINGS,
    "merchant_updates": MERCHANT_UPDATES,
    "cities": CITIES,
}

# The stored weekly rollup: five grain columns, measures, dates, partition.
ROLLUP_KEY = ["passenger_id", "city_name", "business_name", "primary_cuisine_names", "week_of"]
ROLLUP = _schema(
    ("passenger_id", T.LongType()),
    ("city_name", T.StringType()),
    ("business_name", T.StringType()),
    ("primary_cuisine_names", T.StringType()),
    ("week_of", T.DateType()),
    ("no_of_orders", T.LongType()),
    ("gmv_usd", T.DoubleType()),
    ("promo_expense_usd", T.DoubleType()),
    ("min_date_local", T.DateType()),
    ("max_date_local", T.DateType()),
    ("partition_date", T.DateType()),
)
