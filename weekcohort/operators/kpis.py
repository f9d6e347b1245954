"""Weekly KPIs from the rollup: exact and sketch-based customer counts, order-value quantiles, top lists.

Distinct customer counts are exact where asked (Spark plans them as an
aggregate on ``(segment, week, customer)`` followed by a count, so a hot brand
is combined map-side). The approximate forms use mergeable HLL sketches:
one sketch per segment and week can be stored and unioned over any range of
weeks later, which is what long-history dashboards need.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.functions.tags import explode_tags
from weekcohort.operators.rollup import usd

SKETCH_LG_K = 14


def _segment_rows(rollup: DataFrame, segment_column: str) -> DataFrame:
    if segment_column == "cuisine":
        return explode_tags(rollup)
    return rollup


def weekly_kpis(rollup: DataFrame, segment_column: str = "business_name", promo_share: bool = True) -> DataFrame:
    """Per segment and week: distinct customers, orders, USD GMV and promotion (and promotion share)."""
    rows = _segment_rows(rollup, segment_column)
    out = rows.groupBy(segment_column, "week_of").agg(
        F.count_distinct("passenger_id").alias("customers"),
        F.sum("no_of_orders").alias("orders"),
        F.sum("gmv_usd").alias("gmv_usd"),
        F.sum("promo_expense_usd").alias("promo_expense_usd"),
    )
    if promo_share:
        gmv = F.col("gmv_usd")
        out = out.withColumn("promo_share", F.when(gmv != 0, F.col("promo_expense_usd") / gmv))
    return out


def customer_sketches(rollup: DataFrame, segment_column: str = "business_name", lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of the customers of each segment and week (binary, mergeable)."""
    rows = _segment_rows(rollup, segment_column)
    return rows.groupBy(segment_column, "week_of").agg(F.hll_sketch_agg("passenger_id", lg_k).alias("customers_sketch"))


def approx_customers(sketches: DataFrame, segment_column: str = "business_name") -> DataFrame:
    """The estimate of each stored sketch."""
    return sketches.select(segment_column, "week_of", F.hll_sketch_estimate("customers_sketch").alias("approx_customers"))


def approx_customers_over_weeks(sketches: DataFrame, first: dt.date, last: dt.date, segment_column: str = "business_name") -> DataFrame:
    """Approximate distinct customers of each segment over a range of weeks, by unioning weekly sketches."""
    return (
        sketches.where(dates.weeks_between("week_of", first, last))
        .groupBy(segment_column)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers_sketch", True)).alias("approx_customers"))
    )


def order_value_quantiles(
    bookings: DataFrame, first: dt.date, last: dt.date, state: str = "COMPLETED", accuracy: int = 10000
) -> DataFrame:
    """Approximate p50, p90 and p99 of completed USD order value per city and week.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a city holding most orders costs no more
    memory than a small one; each returned value is one of the inputs with a
    rank error of at most ``1 / accuracy``.
    """
    rows = bookings.where(
        dates.dated_between(bookings, first, last)
        & (F.col("booking_state_simple") == F.lit(state))
        & F.col("gross_merchandise_value").isNotNull()
        & F.col("fx_one_usd").isNotNull()
    )
    value = usd("gross_merchandise_value")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("city_id", dates.week_start(dates.order_date(rows)).alias("week_of"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
        .select("city_id", "week_of", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "n")
    )


def top_per_week(df: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """The ``k`` highest ``value`` rows of each week, ties by ``name`` ascending, numbered from 1.

    A ``row_number`` filter lets Spark keep only the top ``k`` per week on each
    partition before the shuffle (a window group limit).
    """
    order = Window.partitionBy("week_of").orderBy(F.col(value).desc(), F.col(name).asc())
    return (
        df.select("*", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= k)
        .select("week_of", F.col("rank").cast("int").alias("rank"), name, value)
    )


def new_customers_by_brand(first_orders: DataFrame) -> DataFrame:
    """Distinct first-time customers per brand and week from first-order rows."""
    known = first_orders.where(F.col("business_name").isNotNull() & F.col("passenger_id").isNotNull())
    return known.groupBy("week_of", "business_name").agg(F.count_distinct("passenger_id").alias("new_customers"))

