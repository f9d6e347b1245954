"""Exchange rates that single bookings can't distort."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators.quality import fx_medians
from weekcohort.sources.tables import broadcast_if_small


def trusted_rates(bookings: DataFrame, cities: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``currency_code, order_date, fx_one_usd`` for every currency of ``cities`` and day from ``first_day`` to ``last_day``.

    The rate is the median of all bookings in the currency on that day, of any
    state, so a few mistyped rates don't move it. Rates of zero or below don't
    count. A day without bookings takes the rate of the latest day before it, or
    else of the first one after it. It is null for a currency without any rate.
    """
    currencies = broadcast_if_small(cities.select("city_id", "currency_code"))
    rated = bookings.where(dates.dated_between(bookings, first_day, last_day) & (F.col("fx_one_usd") > 0)).join(currencies, "city_id")
    medians = fx_medians(rated, place="currency_code")
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("order_date")
    calendar = cities.where("currency_code IS NOT NULL").select("currency_code").distinct().select("currency_code", days)
    before = Window.partitionBy("currency_code").orderBy("order_date")
    after = before.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = F.coalesce(F.last("median_fx", ignorenulls=True).over(before), F.first("median_fx", ignorenulls=True).over(after))
    return calendar.join(medians, ["currency_code", "order_date"], "left").select("currency_code", "order_date", rate.alias("fx_one_usd"))


def at_trusted_rates(bookings: DataFrame, cities: DataFrame, rates: DataFrame) -> DataFrame:
    """``bookings`` with the rate of their currency and day in place of their own; null where there is none."""
    currencies = broadcast_if_small(cities.select("city_id", "currency_code"))
    placed = bookings.drop("fx_one_usd").withColumn("order_date", dates.order_date(bookings)).join(currencies, "city_id", "left")
    return placed.join(broadcast_if_small(rates), ["currency_code", "order_date"], "left").select(*bookings.columns)


def brand_weeks_at_both_rates(reported: DataFrame, trusted: DataFrame) -> DataFrame:
    """Orders, GMV and promotion per brand and week from two rollups of the same bookings: at their own and at trusted rates."""
    none = F.lit(None).cast("double")
    keys = ["business_name", "week_of"]
    own = reported.select(
        *keys, "no_of_orders", F.col("gmv_usd").alias("reported_gmv"), F.col("promo_expense_usd").alias("reported_promo"), none.alias("gmv"), none.alias("promo")
    )
    restated = trusted.select(
        *keys, F.lit(0).cast("long").alias("no_of_orders"), none.alias("reported_gmv"), none.alias("reported_promo"), F.col("gmv_usd").alias("gmv"), F.col("promo_expense_usd").alias("promo")
    )
    return own.unionByName(restated).groupBy(*keys).agg(
        F.sum("no_of_orders").alias("orders"),
        F.sum("reported_gmv").alias("reported_gmv_usd"),
        F.sum("reported_promo").alias("reported_promo_expense_usd"),
        F.sum("gmv").alias("gmv_usd"),
        F.sum("promo").alias("promo_expense_usd"),
    )
