"""What new customers do next: weekly retention cohorts and reorders at the brand of their first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators.rollup import MERCHANT_ATTRIBUTES


def _first_orders(bookings: DataFrame, first_bookings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Bookings (any state and city) dated in ``[first, last]`` that are their customer's first booking."""
    milestones = first_bookings.where(F.col("first_booking_code").isNotNull()).select(
        "passenger_id", F.col("first_booking_code").alias("booking_code")
    ).distinct()
    dated = bookings.where(dates.dated_between(bookings, first, last)).select(
        "passenger_id", "booking_code", "merchant_id", dates.order_date(bookings).alias("order_date")
    )
    return dated.join(milestones, on=["passenger_id", "booking_code"], how="inner")


def retention_cohorts(
    bookings: DataFrame,
    first_bookings: DataFrame,
    first: dt.date,
    last: dt.date,
    max_weeks: int = 12,
    state: str = "COMPLETED",
) -> DataFrame:
    """Weekly cohorts of new customers and the share ordering again 0..``max_weeks`` weeks later.

    A customer's cohort week is the Monday of their first booking found in
    ``[first, last]``; a later order counts when it is completed, dated in
    the given week and is not the first booking itself. Only weeks ending by
    ``last`` appear; weeks without any returning customer show 0.
    """
    firsts = _first_orders(bookings, first_bookings, first, last)
    cohort = firsts.groupBy("passenger_id").agg(dates.week_start(F.min("order_date")).alias("cohort_week"))
    codes = first_bookings.where(F.col("first_booking_code").isNotNull()).select(
        "passenger_id", F.col("first_booking_code").alias("first_code")
    ).distinct()
    activity = bookings.where(
        (F.col("booking_state_simple") == F.lit(state)) & F.col("date_local").isNotNull() & F.col("passenger_id").isNotNull()
    ).select("passenger_id", "booking_code", dates.week_start(dates.order_date(bookings)).alias("week_of"))
    repeat = activity.join(codes, (activity.passenger_id == codes.passenger_id) & (activity.booking_code == codes.first_code), "left_anti")
    weeks_active = repeat.select("passenger_id", "week_of").distinct()
    joined = weeks_active.join(cohort.select("passenger_id", "cohort_week"), on="passenger_id", how="inner")
    since = (F.datediff("week_of", "cohort_week") / 7).cast("int")
    retained = (
        joined.select("cohort_week", since.alias("weeks_since"))
        .where((F.col("weeks_since") >= 0) & (F.col("weeks_since") <= max_weeks))
        .groupBy("cohort_week", "weeks_since")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(max_weeks))).alias("weeks_since")
    ).where(F.date_add("cohort_week", F.col("weeks_since") * 7 + 6) <= F.lit(last))
    return grid.join(retained, on=["cohort_week", "weeks_since"], how="left").select(
        "cohort_week",
        F.col("weeks_since").cast("int").alias("weeks_since"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def first_order_reorders(
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    first: dt.date,
    last: dt.date,
    within_days: int = 28,
    state: str = "COMPLETED",
) -> DataFrame:
    """Per brand: customers whose first platform order was there, and how many ordered there again within ``within_days``.

    A reorder is a completed booking with another code at an outlet of the
    same brand, 1 to ``within_days`` days after the first order's date. The
    join is on customer and brand, so each first order meets only that
    customer's orders at that brand. Completed bookings are first reduced to
    one row per customer, outlet and day holding the lowest and highest code
    (a day has a code other than the first order's exactly when one of the
    two differs from it), so a customer with a huge share of the bookings
    reaches the join as at most one row per outlet and day, combined map-side.
    """
    dim = merchants.select("merchant_id", *MERCHANT_ATTRIBUTES)
    firsts = (
        _first_orders(bookings, first_bookings, first, last)
        .join(dim, on="merchant_id", how="inner")
        .where(F.col("business_name").isNotNull())
        .select("passenger_id", "business_name", F.col("booking_code").alias("first_code"), F.col("order_date").alias("first_date"))
        .distinct()
    )
    completed = (
        bookings.where(
            (F.col("booking_state_simple") == F.lit(state))
            & F.col("date_local").isNotNull()
            & F.col("passenger_id").isNotNull()
            & F.col("booking_code").isNotNull()
        )
        .groupBy("passenger_id", "merchant_id", dates.order_date(bookings).alias("order_date"))
        .agg(F.min("booking_code").alias("low_code"), F.max("booking_code").alias("high_code"))
        .join(dim, on="merchant_id", how="inner")
        .select("passenger_id", "business_name", "order_date", "low_code", "high_code")
    )
    gap = F.datediff(completed.order_date, firsts.first_date)
    cond = (
        (firsts.passenger_id == completed.passenger_id)
        & (firsts.business_name == completed.business_name)
        & ((completed.low_code != firsts.first_code) | (completed.high_code != firsts.first_code))
        & (gap >= 1)
        & (gap <= within_days)
    )
    reordered = firsts.join(completed, cond, "left_semi").select("passenger_id", "business_name").distinct().withColumn("reordered", F.lit(1))
    customers = firsts.select("passenger_id", "business_name").distinct()
    per_brand = (
        customers.join(reordered, on=["passenger_id", "business_name"], how="left")
        .groupBy("business_name")
        .agg(F.count(F.lit(1)).alias("first_order_customers"), F.count("reordered").alias("reordered_customers"))
    )
    return per_brand.select(
        "business_name",
        F.col("first_order_customers").cast("long"),
        F.col("reordered_customers").cast("long"),
        (F.col("reordered_customers") / F.col("first_order_customers")).alias("reorder_rate"),
    )
