"""The customer table of first and last bookings, kept up to date from bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcohort.functions import dates

#: Orders dated earlier have no real date.
EARLIEST = dt.date(2000, 1, 1)


def refreshed_milestones(first_bookings: DataFrame, bookings: DataFrame, state: str = "COMPLETED") -> DataFrame:
    """``first_bookings`` with each customer's first and last booking brought up to date.

    Candidates are the customer's bookings in ``state``, in any city, and the
    first and last booking known so far; of equal times the lowest code counts, and one without a time only if no
    other has one. Each customer is reduced to two bookings before the shuffle,
    so the result can be refreshed again with new bookings alone, and a second
    refresh with the same ones changes nothing. A customer without candidates keeps a row of nulls.
    """
    made = (F.col("booking_state_simple") == state) & (F.col("date_local") >= F.lit(f"{EARLIEST} 00:00:00").cast("timestamp_ntz"))
    new = bookings.where(made & F.col("passenger_id").isNotNull()).select("passenger_id", F.col("booking_code").alias("code"), F.col("date_local").alias("time"))
    pairs = [F.struct(F.col(f"{end}_booking_code").alias("code"), F.col(f"{end}_booking_local").alias("time")) for end in ("first", "last")]
    known = first_bookings.select("passenger_id", F.inline(F.array(*pairs)))
    timed = F.col("code").isNotNull() & F.col("time").isNotNull()
    since = dates.microseconds(F.col("time"))

    def least(sign: int) -> Column:
        return F.min(F.when(timed, F.struct((sign * since).alias("order"), "code", "time")))

    customers = known.unionByName(new).groupBy("passenger_id").agg(
        least(1).alias("first"), least(-1).alias("last"), F.min(F.when(F.col("time").isNull(), F.col("code"))).alias("untimed")
    )
    return customers.select(
        "passenger_id",
        F.coalesce("first.code", "untimed").alias("first_booking_code"),
        F.col("first.time").alias("first_booking_local"),
        F.coalesce("last.code", "untimed").alias("last_booking_code"),
        F.col("last.time").alias("last_booking_local"),
    )
