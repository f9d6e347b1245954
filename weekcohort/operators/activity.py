"""Active customers day by day, without a copy of each order for every day it counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_active_customers(orders: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 28) -> DataFrame:
    """``business_name, day, active_customers``: distinct customers with an order in the ``days`` days up to each day.

    ``orders`` has ``passenger_id, business_name, order_date``. An order makes a
    customer active for ``days`` days; where these stretches of a customer and
    brand touch, they are one. Each stretch then only counts twice, when it
    starts and when it ends, and a running sum over a brand's days gives the
    number of customers. Days without any are left out; a null brand is one of
    its own, and orders of unknown customers don't count.
    """
    visits = orders.where(F.col("passenger_id").isNotNull()).select("passenger_id", "business_name", "order_date").distinct()
    pair = Window.partitionBy("passenger_id", "business_name").orderBy("order_date")
    visits = visits.select(
        "business_name",
        "order_date",
        F.datediff("order_date", F.lag("order_date").over(pair)).alias("gap_before"),
        F.datediff(F.lead("order_date").over(pair), "order_date").alias("gap_after"),
    )
    day_in_range = [F.greatest(day, F.lit(first_day)).alias("day") for day in (F.col("order_date"), F.date_add("order_date", days))]
    starts = F.when(F.coalesce(F.col("gap_before") > days, F.lit(True)), F.struct(day_in_range[0], F.lit(1).alias("change")))
    ends = F.when(F.coalesce(F.col("gap_after") > days, F.lit(True)), F.struct(day_in_range[1], F.lit(-1).alias("change")))
    changes = visits.select("business_name", F.inline(F.filter(F.array(starts, ends), lambda change: change.isNotNull())))
    daily = changes.where(F.col("day") <= F.lit(last_day)).groupBy("business_name", "day").agg(F.sum("change").alias("change"))
    brand = Window.partitionBy("business_name").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(brand), 1), F.lit(last_day))
    levels = daily.select("business_name", "day", until.alias("until"), F.sum("change").over(brand).alias("active_customers"))
    return levels.where("active_customers > 0").select("business_name", F.explode(F.sequence("day", "until")).alias("day"), "active_customers")
