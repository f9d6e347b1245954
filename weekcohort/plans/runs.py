"""Scheduled runs over the stored weekly rollup.

* ``refresh_rollup``: rebuild and store chosen rollup weeks.
* ``weekly_report_run``: refresh the nine rollup weeks a report week needs,
  then build and store the brand, cuisine and churn reports from the stored rollup.
* ``late_refresh``: rewrite only the stored weeks touched by bookings that
  arrived after a cutoff.
* ``reconcile_rollup``: compare the stored rollup with the bookings it came from.

Every write replaces whole weeks, so rerunning any of these with the same
arguments leaves the same stored data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.functions import dates
from weekcohort.operators.rollup import qualifying_bookings, usd, weekly_rollup
from weekcohort.plans import reports
from weekcohort.sources import store
from weekcohort.sources.schemas import ROLLUP


def refresh_rollup(
    bookings: DataFrame,
    merchants: DataFrame,
    path: str,
    first_week: dt.date,
    last_week: dt.date,
    city_id: int | None = 10,
    state: str = "COMPLETED",
) -> list[dt.date]:
    """Rebuild the rollup weeks ``first_week..last_week`` and store exactly those weeks."""
    weeks = dates.mondays(first_week, last_week)
    store.write_weeks(weekly_rollup(bookings, merchants, first_week, last_week, city_id, state), path, weeks)
    return weeks


def _stored_counts(spark: SparkSession, path: str, output: str, weeks: list[dt.date]) -> DataFrame:
    wanted = spark.createDataFrame(
        [(output, w) for w in weeks],
        T.StructType([T.StructField("output", T.StringType()), T.StructField("partition_date", T.DateType())]),
    )
    stored = store.read_weeks(spark, path, min(weeks), max(weeks))
    counts = stored.groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))
    return wanted.join(counts, on="partition_date", how="left").select(
        "output", "partition_date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def weekly_report_run(
    spark: SparkSession,
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    base: str,
    week: dt.date,
    city_id: int = 10,
    state: str = "COMPLETED",
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Refresh rollup weeks W-8..W under ``base/rollup``, then store the three reports of W.

    Returns one row per stored partition: ``output, partition_date, rows``.
    """
    dates.require_monday(week)
    rollup_path = f"{base}/rollup"
    weeks = refresh_rollup(bookings, merchants, rollup_path, dates.add_weeks(week, -lookback_weeks), week, city_id, state)
    rollup = store.read_weeks(spark, rollup_path, weeks[0], weeks[-1], ROLLUP)
    outputs = {
        "brand_lifecycle": reports.brand_lifecycle(rollup, bookings, first_bookings, merchants, week, active_days, lookback_weeks),
        "cuisine_lifecycle": reports.cuisine_lifecycle(
            rollup, bookings, first_bookings, merchants, week, False, active_days, lookback_weeks
        ).withColumn("partition_date", F.lit(week)),
        "brand_churn": reports.brand_churn(rollup, week, active_days, lookback_weeks),
    }
    for name, df in outputs.items():
        store.write_weeks(df, f"{base}/{name}", [week])
    summary = _stored_counts(spark, rollup_path, "rollup", weeks)
    for name in outputs:
        summary = summary.unionByName(_stored_counts(spark, f"{base}/{name}", name, [week]))
    return summary


def late_refresh(
    spark: SparkSession,
    bookings: DataFrame,
    merchants: DataFrame,
    path: str,
    first_week: dt.date,
    last_week: dt.date,
    cutoff: str,
    city_id: int = 10,
    state: str = "COMPLETED",
) -> DataFrame:
    """Rewrite the stored weeks that received qualifying bookings ingested after ``cutoff`` (UTC).

    Returns ``week_of, late_rows, rollup_rows`` per rewritten week. Only the
    set of touched weeks (at most one value per week) reaches the driver.
    """
    late = qualifying_bookings(bookings, first_week, last_week, city_id, state).where(
        F.col("ingested_at") > dates.instant(cutoff)
    )
    late_by_week = late.groupBy(dates.week_start(dates.order_date(late)).alias("week_of")).agg(
        F.count(F.lit(1)).alias("late_rows")
    )
    late_by_week = late_by_week.checkpoint()
    touched = sorted(r[0] for r in late_by_week.select("week_of").collect())
    if touched:
        in_touched = reduce(or_, [dates.dated_between(bookings, week, week + dt.timedelta(days=6)) for week in touched])
        rebuilt = weekly_rollup(bookings.where(in_touched), merchants, first_week, last_week, city_id, state)
        store.write_weeks(rebuilt.where(F.col("partition_date").isin(touched)), path, touched)
    stored = store.read_weeks(spark, path, first_week, dates.add_weeks(dates.monday_of(last_week), 1))
    rows = stored.where(F.col("partition_date").isin(touched)).groupBy(F.col("partition_date").alias("week_of")).agg(
        F.count(F.lit(1)).alias("rollup_rows")
    )
    return late_by_week.join(rows, on="week_of", how="left").select(
        "week_of", "late_rows", F.coalesce("rollup_rows", F.lit(0)).cast("long").alias("rollup_rows")
    )


def reconcile_rollup(
    bookings: DataFrame,
    rollup: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    city_id: int = 10,
    state: str = "COMPLETED",
    rel_tol: float = 1e-6,
) -> DataFrame:
    """Per week: qualifying booking rows and USD GMV against the rollup's order and GMV sums."""
    source = qualifying_bookings(bookings, first_week, last_week, city_id, state)
    by_week = source.groupBy(dates.week_start(dates.order_date(source)).alias("week_of")).agg(
        F.count(F.lit(1)).alias("booking_rows"),
        F.sum(usd("gross_merchandise_value")).alias("booking_gmv_usd"),
    )
    stored = rollup.groupBy("week_of").agg(
        F.sum("no_of_orders").alias("rollup_orders"), F.sum("gmv_usd").alias("rollup_gmv_usd")
    )
    joined = by_week.join(stored, on="week_of", how="full_outer")
    a, b = F.col("booking_gmv_usd"), F.col("rollup_gmv_usd")
    gmv_equal = (a.isNull() & b.isNull()) | (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    counts_equal = F.coalesce(F.col("booking_rows"), F.lit(0)) == F.coalesce(F.col("rollup_orders"), F.lit(0))
    return joined.select(
        "week_of",
        F.coalesce("booking_rows", F.lit(0)).cast("long").alias("booking_rows"),
        F.coalesce("rollup_orders", F.lit(0)).cast("long").alias("rollup_orders"),
        "booking_gmv_usd",
        "rollup_gmv_usd",
        F.coalesce(counts_equal & gmv_equal, F.lit(False)).alias("matches"),
    )


class ReconciliationError(AssertionError):
    """The stored rollup does not account for the qualifying bookings of some week."""


def require_reconciled(report: DataFrame) -> DataFrame:
    """Fail when any week does not match; otherwise return the report."""
    bad = report.where(~F.col("matches")).select("week_of").orderBy("week_of").collect()
    if bad:
        raise ReconciliationError("rollup does not match bookings for weeks " + ", ".join(str(r[0]) for r in bad))
    return report
