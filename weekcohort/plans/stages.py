"""Single pipeline stages as runnable jobs over the input tables.

The reports are compositions of a few stages: checked scans, the city/state
and date-range filters, the outlet join, the first-booking match, the
calendar and currency conversions and the cuisine-tag split. Each job here
runs one stage alone over the whole tables with the standard settings, so
the stage can be inspected, tested and timed on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.functions.tags import strip_whitespace
from weekcohort.operators import lifecycle as lc
from weekcohort.operators.rollup import (
    RollupSource,
    attach_merchants,
    qualifying_bookings,
    rollup_date_range,
    usd,
    weekly_rollup,
)
from weekcohort.operators.segments import BRAND, CUISINE
from weekcohort.plans import reports
from weekcohort.plans.jobs import DEFAULT, JobSettings
from weekcohort.sources.tables import Sources


def checked_bookings(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The bookings table as read, after its columns and types were checked."""
    return Sources(spark, root).bookings()


def completed_city_bookings(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Bookings of the report city whose state is exactly the completed state."""
    b = Sources(spark, root).bookings()
    return b.where((F.col("city_id") == F.lit(s.city_id)) & (F.col("booking_state_simple") == F.lit(s.state)))


def bookings_in_rollup_range(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Bookings dated from the Monday of the first week through the Monday after the last week."""
    b = Sources(spark, root).bookings()
    first, last = rollup_date_range(s.history_start, s.history_end)
    return b.where(dates.dated_between(b, first, last))


def _history_rollup(spark: SparkSession, root: str, s: JobSettings) -> DataFrame:
    src = Sources(spark, root)
    return weekly_rollup(src.bookings(), src.merchants(), s.history_start, s.history_end, s.city_id, s.state)


def _rollup_of(spark: SparkSession, root: str, s: JobSettings, first: dt.date, last: dt.date) -> DataFrame:
    """Rollup rows of the weeks ``first`` to ``last``, built from the bookings of those weeks alone."""
    src = Sources(spark, root)
    return lc.rollup_weeks(weekly_rollup(src.bookings(), src.merchants(), first, last, s.city_id, s.state), first, last)


def rollup_report_week(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Rollup rows of the report week."""
    return _rollup_of(spark, root, s, s.report_week, s.report_week)


def rollup_lookback_weeks(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Rollup rows of the eight weeks before the report week."""
    week = s.report_week
    return _rollup_of(spark, root, s, dates.add_weeks(week, -s.lookback_weeks), dates.add_weeks(week, -1))


def rollup_tag_rows(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Every rollup row of the history once per cuisine tag occurrence of its text."""
    return CUISINE.expand(_history_rollup(spark, root, s))


def branded_bookings(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Every booking with its outlet's brand and cuisine text (NULL when the outlet is unknown)."""
    src = Sources(spark, root)
    return attach_merchants(src.bookings(), src.merchants())


def bookings_with_merchant_match(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Each booking code and outlet id with whether the outlet join found a dimension row."""
    src = Sources(spark, root)
    dim = src.merchants().select("merchant_id", F.lit(1).alias("hit"))
    joined = src.bookings().join(dim, on="merchant_id", how="left")
    return joined.select("booking_code", "merchant_id", F.col("hit").isNotNull().alias("matched"))


def first_booking_rows(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Bookings of any date, city and state that are their customer's first platform booking."""
    src = Sources(spark, root)
    milestones = src.first_bookings().select("passenger_id", F.col("first_booking_code").alias("booking_code"))
    return src.bookings().join(milestones, on=["passenger_id", "booking_code"], how="inner").select(
        "passenger_id", "booking_code", "merchant_id", "date_local"
    )


def first_last_order_dates(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per customer: first and last date of qualifying orders over the history."""
    b = qualifying_bookings(Sources(spark, root).bookings(), s.history_start, s.history_end, s.city_id, s.state)
    day = dates.order_date(b)
    return b.groupBy("passenger_id").agg(F.min(day).alias("first_date"), F.max(day).alias("last_date"))


def order_calendar(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Each booking's local time, order date and Monday week."""
    b = Sources(spark, root).bookings()
    day = dates.order_date(b)
    return b.select("booking_code", "date_local", day.alias("order_date"), dates.week_start(day).alias("week_of"))


def usd_amounts(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Each booking's order value and promotion in US dollars (NULL when an amount or the rate is NULL)."""
    b = Sources(spark, root).bookings()
    return b.select(
        "booking_code",
        usd("gross_merchandise_value").alias("gmv_usd"),
        usd("promo_expense").alias("promo_expense_usd"),
    )


def cuisine_pieces(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Each piece of each outlet's cuisine text, as split at commas and with edge whitespace stripped."""
    m = Sources(spark, root).merchants()
    pieces = m.select("merchant_id", F.posexplode(F.split(F.col("primary_cuisine_names"), ",", -1)).alias("position", "piece"))
    return pieces.select("merchant_id", F.col("position").cast("int"), "piece", strip_whitespace(F.col("piece")).alias("cuisine"))


def label_matrix_of_week(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The brand label matrix of the report week, without storing it."""
    src = Sources(spark, root)
    week = s.report_week
    return reports.segment_lifecycle(
        RollupSource(src.bookings(), src.merchants(), s.city_id, s.state), src.bookings(), src.first_bookings(),
        src.merchants(), week, BRAND, s.active_days, s.lookback_weeks,
    )
