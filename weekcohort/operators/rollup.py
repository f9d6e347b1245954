"""The weekly customer rollup: the pre-aggregate every lifecycle report reads.

One row per customer, city name, brand, cuisine text and Monday week, holding
the order count, USD GMV, USD promotion and the first and last order date.

Plan: the city, state and date filters reach the Parquet scan; the outlet
dimension is attached with a left equi-join (Spark broadcasts it when its
measured size is under the broadcast threshold, otherwise it shuffles both
sides, and adaptive execution splits a hot outlet's partition); a single
hash aggregate with map-side partial aggregation produces the grain, so a
customer or outlet holding a large share of the rows never concentrates raw
rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.sources.schemas import ROLLUP_KEY

MERCHANT_ATTRIBUTES = ["business_name", "primary_cuisine_names"]


def usd(amount: str, rate: str = "fx_one_usd", on_zero_rate: str = "raise") -> Column:
    """A local amount in US dollars; NULL when the amount or the rate is NULL.

    A zero rate raises under ANSI division; ``on_zero_rate="null"`` turns it into NULL.
    """
    if on_zero_rate == "null":
        return F.try_divide(F.col(amount), F.col(rate))
    return F.col(amount) / F.col(rate)


def rollup_date_range(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """The order dates a rollup run covers: Monday of ``start`` through the Monday after ``end``'s week."""
    return dates.monday_of(start), dates.add_weeks(dates.monday_of(end), 1)


def qualifying_bookings(
    bookings: DataFrame,
    start: dt.date,
    end: dt.date,
    city_id: int | None = 10,
    state: str = "COMPLETED",
) -> DataFrame:
    """Bookings of one city (or all cities when ``city_id`` is None) in the exact state, dated in the run's range.

    The state is compared as stored: ``'completed'`` or ``'COMPLETED '`` do not qualify.
    """
    first, last = rollup_date_range(start, end)
    condition = dates.dated_between(bookings, first, last) & (F.col("booking_state_simple") == F.lit(state))
    if city_id is not None:
        condition = condition & (F.col("city_id") == F.lit(city_id))
    return bookings.where(condition)


def attach_merchants(bookings: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add brand and cuisine text by equal ``merchant_id``; unmatched or NULL ids get NULLs."""
    dim = merchants.select("merchant_id", *MERCHANT_ATTRIBUTES)
    return bookings.join(dim, on="merchant_id", how="left")


def aggregate_rollup(orders: DataFrame, on_zero_rate: str = "raise") -> DataFrame:
    """Group branded orders to the rollup grain. NULL is a group value of its own."""
    day = dates.order_date(orders)
    week = dates.week_start(day)
    grouped = orders.select(
        "passenger_id",
        "city_name",
        "business_name",
        "primary_cuisine_names",
        week.alias("week_of"),
        usd("gross_merchandise_value", on_zero_rate=on_zero_rate).alias("gmv"),
        usd("promo_expense", on_zero_rate=on_zero_rate).alias("promo"),
        day.alias("order_date"),
    ).groupBy(*ROLLUP_KEY)
    return grouped.agg(
        F.count(F.lit(1)).alias("no_of_orders"),
        F.sum("gmv").alias("gmv_usd"),
        F.sum("promo").alias("promo_expense_usd"),
        F.min("order_date").alias("min_date_local"),
        F.max("order_date").alias("max_date_local"),
    ).withColumn("partition_date", F.col("week_of"))


def weekly_rollup(
    bookings: DataFrame,
    merchants: DataFrame,
    start: dt.date,
    end: dt.date,
    city_id: int | None = 10,
    state: str = "COMPLETED",
    on_zero_rate: str = "raise",
) -> DataFrame:
    """The weekly rollup for the weeks of ``start`` through ``end``.

    The date range ends on the Monday after ``end``'s week inclusive, so the
    result also holds a one-day week; storing the rollup keeps only the
    requested weeks (see ``weekcohort.sources.store``).
    """
    orders = qualifying_bookings(bookings, start, end, city_id, state)
    return aggregate_rollup(attach_merchants(orders, merchants), on_zero_rate)


def merge_rollup(partials: DataFrame) -> DataFrame:
    """Merge rollup rows that share a key (sums of counts and amounts, min of mins, max of maxes).

    Used when partial rollups computed from separate batches of bookings are combined.
    """
    return partials.groupBy(*ROLLUP_KEY).agg(
        F.sum("no_of_orders").alias("no_of_orders"),
        F.sum("gmv_usd").alias("gmv_usd"),
        F.sum("promo_expense_usd").alias("promo_expense_usd"),
        F.min("min_date_local").alias("min_date_local"),
        F.max("max_date_local").alias("max_date_local"),
    ).withColumn("partition_date", F.col("week_of"))


class RollupSource:
    """Rollup weeks on demand, computed from bookings with a date range tight to the weeks asked for.

    Report stages ask for different weeks (the report week, the lookback);
    building each from exactly its own order dates keeps the Parquet scan
    to those days, which a filter on the derived ``week_of`` could not do.
    A stored rollup needs no source: filtering its partition column prunes the scan.
    """

    def __init__(self, bookings: DataFrame, merchants: DataFrame, city_id: int | None = 10, state: str = "COMPLETED"):
        self.bookings, self.merchants, self.city_id, self.state = bookings, merchants, city_id, state

    def weeks(self, first_week: dt.date, last_week: dt.date) -> DataFrame:
        """Rollup rows of the whole weeks ``first_week`` through ``last_week``."""
        return self.days(dates.monday_of(first_week), dates.monday_of(last_week) + dt.timedelta(days=6))

    def days(self, first_day: dt.date, last_day: dt.date) -> DataFrame:
        """Rollup rows built from the orders dated ``first_day`` through ``last_day``."""
        condition = dates.dated_between(self.bookings, first_day, last_day) & (F.col("booking_state_simple") == F.lit(self.state))
        if self.city_id is not None:
            condition = condition & (F.col("city_id") == F.lit(self.city_id))
        return aggregate_rollup(attach_merchants(self.bookings.where(condition), self.merchants))
