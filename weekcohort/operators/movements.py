"""Where customers of a brand come from, where they go, and what new ones are worth."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators import lifecycle as lc
from weekcohort.operators.rollup import usd


def not_found_breakdown(labels: DataFrame, rollup: DataFrame, first_orders: DataFrame, lookback_weeks: int = 8) -> DataFrame:
    """Per brand and report week, why customers are new to its recent history.

    ``labels`` has ``passenger_id, business_name, week_of, pax_label`` of all
    report weeks, ``rollup`` the whole history, ``first_orders`` a row for each
    customer's first order by ``week_of``. A pair labelled as not found counts in
    the first class that fits: ``returned_pax`` after a longer break,
    ``new_customer_pax`` in their first week on the platform,
    ``other_brand_pax`` with earlier orders elsewhere, ``no_history_pax``
    otherwise. The earliest week of each pair and of each customer answers this
    for every report week at once. Pairs with a null key are left out.
    """
    found = labels.where((F.col("pax_label") == lc.NOT_FOUND) & F.col("passenger_id").isNotNull() & F.col("business_name").isNotNull())
    pairs = rollup.groupBy("passenger_id", "business_name").agg(F.min("week_of").alias("pair_since"))
    customers = pairs.groupBy("passenger_id").agg(F.min("pair_since").alias("customer_since"))
    new = first_orders.select("passenger_id", "week_of").distinct().withColumn("is_new", F.lit(True))
    reason = (
        F.when(F.col("pair_since") < F.date_sub("week_of", 7 * lookback_weeks), "returned")
        .when(F.col("is_new"), "new_customer")
        .when(F.col("customer_since") < F.col("week_of"), "other_brand")
        .otherwise("no_history")
    )
    explained = (
        found.join(pairs, ["passenger_id", "business_name"], "left")
        .join(customers, "passenger_id", "left")
        .join(new, ["passenger_id", "week_of"], "left")
        .select("business_name", "week_of", reason.alias("reason"))
    )
    counts = [F.count_if(F.col("reason") == r).alias(f"{r}_pax") for r in ("returned", "new_customer", "other_brand", "no_history")]
    return explained.groupBy("business_name", "week_of").agg(F.count("*").alias("unknown_pax"), *counts)


def churned_destinations(lapsed: DataFrame, recent: DataFrame) -> DataFrame:
    """Per brand, how many churned customers still order elsewhere, and the brand that has most of them.

    ``lapsed`` are labelled pairs that did not order in the report week;
    ``recent`` the rollup rows of the weeks in which a churned pair was silent.
    Ties go to the brand lowest by code point. Pairs with a null key are left out.
    """
    churned = lapsed.where((F.col("pax_label") == lc.CHURNED) & F.col("passenger_id").isNotNull() & F.col("business_name").isNotNull())
    churned = churned.select("passenger_id", "business_name")
    active = recent.select("passenger_id", F.col("business_name").alias("other_brand")).distinct()
    customers = active.select("passenger_id").distinct().withColumn("stayed", F.lit(1))
    totals = (
        churned.join(customers, "passenger_id", "left")
        .groupBy("business_name")
        .agg(F.count("*").alias("churned_customers"), F.count("stayed").alias("stayed_customers"))
    )
    moved = churned.join(active.where("other_brand IS NOT NULL"), "passenger_id").groupBy("business_name", "other_brand").agg(F.count("*").alias("customers"))
    top = moved.groupBy("business_name").agg(F.min(F.struct((-F.col("customers")).alias("fewest"), "other_brand")).alias("top"))
    return totals.join(top, "business_name", "left").select(
        "business_name",
        "churned_customers",
        "stayed_customers",
        (F.col("churned_customers") - F.col("stayed_customers")).alias("left_customers"),
        F.col("top.other_brand").alias("top_brand"),
        F.coalesce(-F.col("top.fewest"), F.lit(0)).cast("long").alias("top_brand_customers"),
    )


def new_customer_value(
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    horizons: Sequence[int] = (28, 56, 84),
    state: str = "COMPLETED",
) -> DataFrame:
    """Per brand of the first order and horizon in days, the orders that new customers place on the whole platform.

    New customers placed their first order from ``first_day`` to ``last_day``;
    if several bookings match, the earliest counts, then the lowest outlet.
    Bookings are summed by customer and day before they meet, so a customer with
    very many of them is no burden, and one pass serves all horizons.
    """
    milestones = first_bookings.select("passenger_id", F.col("first_booking_code").alias("booking_code")).distinct()
    matching = bookings.where(dates.dated_between(bookings, first_day, last_day)).join(milestones, ["passenger_id", "booking_code"], "left_semi")
    first = F.min(F.struct("date_local", F.col("merchant_id").isNull().alias("unknown"), "merchant_id")).alias("first")
    firsts = matching.groupBy("passenger_id").agg(first).select("passenger_id", F.to_date("first.date_local").alias("since"), "first.merchant_id")
    firsts = firsts.join(merchants.select("merchant_id", "business_name"), "merchant_id", "left")

    reach = dates.dated_between(bookings, first_day, last_day + dt.timedelta(days=max(horizons) - 1))
    daily = (
        bookings.where(reach & (F.col("booking_state_simple") == state))
        .groupBy("passenger_id", dates.order_date(bookings).alias("day"))
        .agg(F.count("*").alias("orders"), F.sum(usd("gross_merchandise_value")).alias("gmv_usd"), F.sum(usd("promo_expense")).alias("promo_expense_usd"))
    )
    age = F.datediff("day", "since")

    def within(days: int, measure: str) -> Column:
        return F.sum(F.when((age >= 0) & (age < days), F.col(measure))).alias(f"{measure}_{days}")

    measures = ["orders", "gmv_usd", "promo_expense_usd"]
    spent = daily.join(firsts.select("passenger_id", "since"), "passenger_id").groupBy("passenger_id").agg(*[within(h, m) for h in horizons for m in measures])
    brands = firsts.join(spent, "passenger_id", "left").groupBy("business_name").agg(
        F.count("*").alias("new_customers"), *[F.sum(f"{m}_{h}").alias(f"{m}_{h}") for h in horizons for m in measures]
    )
    rows = [
        F.struct(
            F.lit(h).alias("horizon_days"), "new_customers", F.coalesce(f"orders_{h}", F.lit(0)).cast("long").alias("orders"), *[F.col(f"{m}_{h}").alias(m) for m in measures[1:]]
        )
        for h in horizons
    ]
    return brands.select("business_name", F.inline(F.array(*rows)))


def gmv_changes(rollup: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Per brand and week, how GMV changed with the customers it gained, won back, kept and lost.

    ``rollup`` has the whole history. A customer of the week is retained if they
    also ordered the week before, returned if they ordered in any earlier week,
    else new; one of the week before who stayed away is lost. Each of a pair's weeks is
    compared with the one before and the one after it, so the history is
    shuffled once. Pairs with a null key are left out; a null GMV counts as 0.
    """
    known = F.col("passenger_id").isNotNull() & F.col("business_name").isNotNull()
    weeks = rollup.where(known).groupBy("passenger_id", "business_name", "week_of").agg(F.coalesce(F.sum("gmv_usd"), F.lit(0.0)).alias("gmv"))
    pair = Window.partitionBy("passenger_id", "business_name").orderBy("week_of")
    weeks = weeks.select(
        "*", F.lag("week_of").over(pair).alias("week_before"), F.lag("gmv").over(pair).alias("gmv_before"), F.lead("week_of").over(pair).alias("week_after")
    )
    kept = F.col("week_before") == F.date_sub("week_of", 7)
    kind = F.when(F.col("week_before").isNull(), "new").when(kept, "retained").otherwise("returned")
    came = F.struct("week_of", kind.alias("kind"), "gmv", F.when(kept, F.col("gmv_before")).otherwise(0.0).alias("previous"))
    left = F.struct(F.date_add("week_of", 7).alias("week_of"), F.lit("lost").alias("kind"), F.lit(0.0).alias("gmv"), F.col("gmv").alias("previous"))
    gone = F.coalesce(F.col("week_after") != F.date_add("week_of", 7), F.lit(True))
    moves = weeks.select("business_name", F.inline(F.when(gone, F.array(came, left)).otherwise(F.array(came))))

    def total(kind: str, measure: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col(measure)).otherwise(0.0))

    return (
        moves.where(dates.weeks_between("week_of", first_week, last_week))
        .groupBy("business_name", "week_of")
        .agg(
            F.sum("previous").alias("previous_gmv_usd"),
            F.sum("gmv").alias("gmv_usd"),
            *[F.count_if(F.col("kind") == k).alias(f"{k}_customers") for k in ("new", "returned", "retained", "lost")],
            total("new", "gmv").alias("new_gmv_usd"),
            total("returned", "gmv").alias("returned_gmv_usd"),
            total("retained", "previous").alias("retained_previous_gmv_usd"),
            total("retained", "gmv").alias("retained_gmv_usd"),
            total("lost", "previous").alias("lost_gmv_usd"),
        )
    )
