"""Where the customers of newly opened outlets come from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcohort.functions import dates


def opened_outlets(merchants: DataFrame, merchant_updates: DataFrame) -> DataFrame:
    """``merchant_id, business_name`` of outlets that the change feed adds to the snapshot, with the brand they opened under."""
    opening = F.min(F.struct("changed_at", "change_id", "business_name")).alias("opening")
    inserted = merchant_updates.where(F.col("op") == "insert").groupBy("merchant_id").agg(opening)
    return inserted.join(merchants, "merchant_id", "left_anti").select("merchant_id", "opening.business_name")


def new_outlet_customers(
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    merchant_updates: DataFrame,
    first_day: dt.date,
    state: str = "COMPLETED",
) -> DataFrame:
    """Per new outlet, its customers by what they had ordered before the day of their first order there.

    A customer counts in the first class that fits: orders from other outlets of
    the brand, any other order or an earlier first booking, neither. Only the
    first day of each customer with an outlet, with a brand and on the platform
    decides, so bookings are reduced to these before they meet.
    """
    opened = opened_outlets(merchants, merchant_updates)
    day = dates.order_date(bookings)
    made = bookings.where(F.col("passenger_id").isNotNull() & (F.col("booking_state_simple") == state) & (day >= F.lit(first_day)))
    visits = made.groupBy("passenger_id", "merchant_id").agg(F.min(day).alias("since"))
    outlets = merchants.select("merchant_id", "business_name", F.lit(False).alias("is_new")).unionByName(opened.withColumn("is_new", F.lit(True)))
    visits = visits.join(outlets, "merchant_id", "left")
    brands = visits.where("business_name IS NOT NULL").groupBy("passenger_id", "business_name").agg(F.min("since").alias("brand_since"))
    known = first_bookings.select("passenger_id", F.to_date("first_booking_local").alias("since"))
    customers = visits.select("passenger_id", "since").unionByName(known).groupBy("passenger_id").agg(F.min("since").alias("customer_since"))
    came = visits.where("is_new").join(brands, ["passenger_id", "business_name"], "left").join(customers, "passenger_id")
    same_brand = F.coalesce(F.col("brand_since") < F.col("since"), F.lit(False))
    earlier = F.col("customer_since") < F.col("since")
    return came.groupBy("merchant_id", "business_name").agg(
        F.min("since").alias("first_order_date"),
        F.count("*").alias("customers"),
        F.count_if(same_brand).alias("same_brand_customers"),
        F.count_if(~same_brand & earlier).alias("other_customers"),
        F.count_if(~same_brand & ~earlier).alias("first_time_customers"),
    )
