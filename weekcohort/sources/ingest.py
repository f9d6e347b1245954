"""Bookings ingest: keep rows usable for weekly reporting, set the others aside, collapse re-deliveries.

Rules, checked in order; a row is rejected with the first one it breaks:

1. ``missing_date``: ``date_local`` is NULL.
2. ``bad_date``: ``date_local`` is before 2000-01-01 (placeholder dates such as 1970-01-01).
3. ``missing_passenger``: ``passenger_id`` is NULL.

Accepted rows are returned unchanged: repeats stay repeated and no text is
altered. Accepted plus rejected rows are exactly the input rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.sources.schemas import BOOKINGS

EARLIEST_DATE = dt.date(2000, 1, 1)
WEEK_PARTITION = "order_week"


def rejection_reason(df: DataFrame) -> Column:
    """The first ingest rule a row breaks, or NULL when it breaks none."""
    date = F.col("date_local")
    too_early = date < F.lit(f"{EARLIEST_DATE.isoformat()} 00:00:00").cast(df.schema["date_local"].dataType)
    return (
        F.when(date.isNull(), F.lit("missing_date"))
        .when(too_early, F.lit("bad_date"))
        .when(F.col("passenger_id").isNull(), F.lit("missing_passenger"))
    )


def accepted(bookings: DataFrame) -> DataFrame:
    """Rows breaking no ingest rule, all columns unchanged."""
    return bookings.where(rejection_reason(bookings).isNull())


def quarantined(bookings: DataFrame) -> DataFrame:
    """Rows breaking a rule, with ``reason`` = the first rule broken."""
    return bookings.withColumn("reason", rejection_reason(bookings)).where(F.col("reason").isNotNull())


def write_ingest(bookings: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Store accepted rows partitioned by order week and rejected rows with their reason.

    Each output is a write of its own and scans the bookings once.
    """
    tagged = bookings.withColumn("reason", rejection_reason(bookings))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    (
        good.withColumn(WEEK_PARTITION, dates.week_start(dates.order_date(good)))
        .write.mode("overwrite")
        .partitionBy(WEEK_PARTITION)
        .parquet(accepted_path)
    )
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def latest_copies(bookings: DataFrame) -> DataFrame:
    """One row per booking code: the copy with the greatest ``ingested_at``.

    Ties between differing copies go to the copy that sorts last by the other
    columns in table order (NULL lowest, text by code point). Each code is
    reduced with ``max`` over a struct, a partial aggregate, so a code
    delivered many times never gathers its copies in one place.
    """
    others = [c for c in BOOKINGS.fieldNames() if c not in ("booking_code", "ingested_at")]
    best = F.max(F.struct(F.col("ingested_at"), *[F.col(c) for c in others])).alias("best")
    picked = bookings.groupBy("booking_code").agg(best)
    return picked.select("booking_code", *[F.col(f"best.{c}").alias(c) for c in others], F.col("best.ingested_at").alias("ingested_at")).select(
        *BOOKINGS.fieldNames()
    )


def duplicate_report(bookings: DataFrame) -> DataFrame:
    """Booking codes delivered more than once: copies, distinct full rows, first and last arrival.

    Full rows are compared with NULLs equal to NULLs. Distinct rows are first
    reduced per (code, full row), so only a handful of rows per code reach
    the final aggregate.
    """
    per_row = bookings.groupBy(*BOOKINGS.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("booking_code")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("copies") > 1)
        .select("booking_code", F.col("copies").cast("long"), F.col("distinct_rows").cast("long"), "first_ingested_at", "last_ingested_at")
    )
