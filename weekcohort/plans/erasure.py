"""Erasure of inactive customers from stored bookings, rollup and milestones.

The three tables lie in ``CommittedTables``. An erasure rewrites only the weeks
that hold an erased customer and makes them current in all tables with one
record, after checking that nobody is left. So a run that stops anywhere has
erased nothing yet, and its restart does all of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.functions import dates
from weekcohort.operators.rollup import merge_rollup
from weekcohort.sources.commits import CommittedTables
from weekcohort.sources.schemas import BOOKINGS, FIRST_BOOKINGS, ROLLUP
from weekcohort.sources.store import PARTITION, new_run_dir

#: The Monday under which rows without a week are stored.
NO_WEEK = dt.date(1900, 1, 1)
_WEEK = T.StructField(PARTITION, T.DateType())
TABLES = {
    "bookings": T.StructType([*BOOKINGS, _WEEK]),
    "weekly_rollup": ROLLUP,
    "first_bookings": T.StructType([*FIRST_BOOKINGS, _WEEK]),
}


class CustomersLeft(RuntimeError):
    """Erased customers would still be found in a stored table."""


def store_customer_tables(tables: CommittedTables, bookings: DataFrame, rollup: DataFrame, first_bookings: DataFrame) -> None:
    """Store bookings by order week, the rollup by its own weeks, and the milestone table as a whole."""
    week = F.coalesce(dates.week_start(dates.order_date(bookings)), F.lit(NO_WEEK))
    rows = {"bookings": bookings.withColumn(PARTITION, week), "weekly_rollup": rollup, "first_bookings": first_bookings.withColumn(PARTITION, F.lit(NO_WEEK))}
    batch = tables.batch("load")
    for name, table in rows.items():
        batch.write(name, table, [row[0] for row in table.select(PARTITION).distinct().collect()])
    batch.commit()


def inactive_customers(bookings: DataFrame, first_bookings: DataFrame, since: dt.date) -> DataFrame:
    """Known customers without a booking, of any state, dated ``since`` or later."""
    seen = bookings.select("passenger_id", dates.order_date(bookings).alias("day"))
    listed = first_bookings.select("passenger_id", F.lit(None).cast("date").alias("day"))
    last = seen.unionByName(listed).where("passenger_id IS NOT NULL").groupBy("passenger_id").agg(F.max("day").alias("day"))
    return last.where(F.col("day").isNull() | (F.col("day") < F.lit(since))).select("passenger_id")


def _without(name: str, rows: DataFrame, erased: DataFrame) -> DataFrame:
    if name == "first_bookings":
        return rows.join(erased, "passenger_id", "left_anti").select(*rows.columns)
    marked = rows.join(erased.withColumn("erased", F.lit(True)), "passenger_id", "left")
    hidden = marked.withColumn("passenger_id", F.when(F.col("erased").isNull(), F.col("passenger_id"))).select(*rows.columns)
    return merge_rollup(hidden).select(*rows.columns) if name == "weekly_rollup" else hidden


def erase_inactive_customers(tables: CommittedTables, since: dt.date) -> DataFrame:
    """Erase customers without bookings ``since`` that day; returns the rows of each table and week that held one.

    Their bookings stay, without the customer; their rollup rows merge into those
    of unknown customers, which keeps all totals; their milestones are deleted.
    A second run finds nobody and changes nothing.
    """
    spark, always = tables.spark, (dt.date.min, dt.date.max)
    stored = {name: tables.read(name, columns, *always) for name, columns in TABLES.items()}
    path = new_run_dir(spark, "erased")
    inactive_customers(stored["bookings"], stored["first_bookings"], since).write.parquet(f"{path}/customers")
    erased = spark.read.schema("passenger_id long").parquet(f"{path}/customers")

    held = [
        rows.join(erased, "passenger_id").groupBy(F.lit(name).alias("output"), F.col(PARTITION).alias("week")).agg(F.count_distinct("passenger_id").alias("erased_customers"))
        for name, rows in stored.items()
    ]
    held[0].unionByName(held[1]).unionByName(held[2]).join(tables.entries(), ["output", "week"]).select(
        "output", "week", "erased_customers", F.col("rows").alias("rows_before")
    ).write.parquet(f"{path}/held")
    report = spark.read.schema("output string, week date, erased_customers long, rows_before long").parquet(f"{path}/held")

    weeks: dict[str, list[dt.date]] = {}
    for row in report.select("output", "week").collect():
        weeks.setdefault(row.output, []).append(row.week)
    if weeks:
        batch = tables.batch(f"erase/{since}")
        for name, concerned in weeks.items():
            rows = stored[name].where(F.col(PARTITION).isin(concerned))
            batch.write(name, _without(name, rows, erased), concerned)
        for name, columns in TABLES.items():
            if not batch.read(name, columns, *always).join(erased, "passenger_id", "left_semi").isEmpty():
                raise CustomersLeft(f"{name} still holds erased customers; nothing was changed")
        batch.commit()
    after = tables.entries().select("output", "week", F.col("rows").alias("rows_after"))
    return report.join(after, ["output", "week"]).select(
        F.col("output").alias("table_name"), F.nullif("week", F.lit(NO_WEEK)).alias(PARTITION), "erased_customers", "rows_before", "rows_after"
    )
