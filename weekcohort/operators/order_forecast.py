"""How many orders each recent customer will place in the coming weeks.

A customer's history is a short array of weekly order counts. Sliding over it
gives an example for every past week whose following weeks are over: the nine
weeks up to it, and the orders in the four after it. A linear regression on
these gives the expected number, which is what a squared error asks for; it is
applied with built-in functions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcohort.functions import dates

#: Weeks ahead that are forecast.
HORIZON_WEEKS = 4
#: Weeks before the report week in which a customer counts as recent.
LOOKBACK_WEEKS = 8
#: Report weeks to learn from, the latest that are over.
TRAINING_WEEKS = 12


def weekly_orders(rollup: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """``passenger_id, orders``: each known customer's number of orders in every week of the range, as an array."""
    counts = [F.coalesce(F.sum(F.when(F.col("week_of") == F.lit(week), F.col("no_of_orders"))), F.lit(0)) for week in dates.mondays(first_week, last_week)]
    held = rollup.where(F.col("passenger_id").isNotNull() & dates.weeks_between("week_of", first_week, last_week))
    return held.groupBy("passenger_id").agg(F.array(*counts).alias("orders"))


def features() -> dict[str, Column]:
    """What the model sees of ``recent``, a customer's orders in the weeks up to the report week, by name."""
    active = F.size(F.filter("recent", lambda n: n > 0)).cast("double")
    total = F.aggregate("recent", F.lit(0).cast("long"), lambda s, n: s + n).cast("double")
    lags = {f"orders_{LOOKBACK_WEEKS - i}_weeks_before": F.col("recent")[i].cast("double") for i in range(LOOKBACK_WEEKS + 1)}
    return lags | {"active_weeks": active, "log_orders": F.log1p(total)}


@dataclass(frozen=True)
class OrderModel:
    """Weight of each feature, and the intercept."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame) -> OrderModel:
        """Learn from rows with ``recent`` and ``later``; without any, orders are expected to repeat."""
        named = features()
        if examples.isEmpty():
            repeated = [f"orders_{i}_weeks_before" for i in range(HORIZON_WEEKS)]
            return cls({name: float(name in repeated) for name in named}, 0.0)
        rows = examples.select(F.col("later").cast("double").alias("later"), *[c.alias(f"f_{name}") for name, c in named.items()])
        rows = VectorAssembler(inputCols=[f"f_{name}" for name in named], outputCol="features").transform(rows)
        model = LinearRegression(labelCol="later", regParam=1e-4).fit(rows.select("features", "later"))
        return cls(dict(zip(named, map(float, model.coefficients), strict=True)), float(model.intercept))

    def expected(self) -> Column:
        """Expected orders, never below zero."""
        value = F.lit(self.intercept)
        for name, feature in features().items():
            value = value + F.lit(self.weights[name]) * feature
        return F.greatest(value, F.lit(0.0))


def _recent(held: DataFrame) -> DataFrame:
    return held.where(F.exists("recent", lambda n: n > 0))


def order_forecast(rollup: DataFrame, first_week: dt.date, week: dt.date) -> DataFrame:
    """``passenger_id, expected_orders`` in the four weeks after ``week``, for customers with orders in it or the eight before.

    Nothing after the week's Sunday is read. Customers without an id are left out.
    """
    start = max(dates.require_monday(first_week), dates.add_weeks(dates.require_monday(week), 1 - TRAINING_WEEKS - HORIZON_WEEKS - LOOKBACK_WEEKS))
    held = weekly_orders(rollup, start, week)
    span, weeks = LOOKBACK_WEEKS + 1, len(dates.mondays(start, week))
    windows = [
        F.struct(F.slice("orders", at, span).alias("recent"), F.slice("orders", at + span, HORIZON_WEEKS).alias("after"))
        for at in range(1, weeks - span - HORIZON_WEEKS + 2)
    ]
    examples = held.select(F.inline(F.array(*windows))) if windows else held.select(F.col("orders").alias("recent"), F.col("orders").alias("after")).limit(0)
    later = F.aggregate("after", F.lit(0).cast("long"), lambda s, n: s + n)
    model = OrderModel.fit(_recent(examples).select("recent", later.alias("later")))
    missing = F.array_repeat(F.lit(0).cast("long"), max(span - weeks, 0))
    latest = held.select("passenger_id", F.slice(F.concat(missing, "orders"), -span, span).alias("recent"))
    return _recent(latest).select("passenger_id", model.expected().alias("expected_orders"))


def held_out_report(forecast: DataFrame, rollup: DataFrame, week: dt.date) -> DataFrame:
    """How a forecast made in ``week`` compares with the orders placed since, as one row.

    ``customers, expected_orders, placed_orders, squared_error, repeated_error``: the last is the mean squared
    error of expecting each customer's orders of the last four weeks again.
    """
    past = dates.add_weeks(week, 1 - HORIZON_WEEKS)
    held = weekly_orders(rollup, past, dates.add_weeks(week, HORIZON_WEEKS))

    def total(start: int) -> Column:
        return F.coalesce(F.aggregate(F.slice("orders", start, HORIZON_WEEKS), F.lit(0).cast("long"), lambda s, n: s + n), F.lit(0))

    judged = forecast.join(held, "passenger_id", "left").select("expected_orders", total(1).alias("before"), total(1 + HORIZON_WEEKS).alias("placed"))
    return judged.agg(
        F.count("*").alias("customers"),
        F.sum("expected_orders").alias("expected_orders"),
        F.sum("placed").alias("placed_orders"),
        F.avg(F.pow(F.col("expected_orders") - F.col("placed"), F.lit(2))).alias("squared_error"),
        F.avg(F.pow(F.col("before") - F.col("placed"), F.lit(2))).alias("repeated_error"),
    )
