"""Weekly publication: one kept rollup and the three reports of each week.

* ``WeeklyPublication`` is the regular run. It works on catalog tables: every
  Monday it brings the kept rollup up to date with what has arrived since the
  run before, and makes the reports of the week that just ended. Reports are not
  touched again, so they stay as they were published.
* ``backfill_reports`` makes the reports of a range of weeks, a few weeks at a
  time, and goes on where it was stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.functions import dates
from weekcohort.operators.lifecycle import first_order_rows
from weekcohort.operators.rollup import aggregate_rollup, attach_merchants, weekly_rollup
from weekcohort.operators.segments import BRAND, CUISINE, Segment
from weekcohort.plans import backfill, reports
from weekcohort.sources.catalog import WeeklyTable
from weekcohort.sources.commits import CommittedTables
from weekcohort.sources.schemas import ROLLUP
from weekcohort.sources.store import PARTITION, clustered, read_if_stored, request_key
from weekcohort.sources.tables import Sources

#: The Monday for whose run a booking is the first time there.
LANDED = "landed_by"


@dataclass(frozen=True)
class ReportRules:
    """What counts as an order of the reports, and when a customer counts as active."""

    city_id: int = 10
    state: str = "COMPLETED"
    active_days: int = 28
    lookback_weeks: int = 8


def _at_once(tasks: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs side by side; the first failure is raised once all have ended."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(tasks)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(task)) for task in tasks]:
            done.result()


class WeeklyPublication:
    """The weekly run over catalog schema ``schema``, which holds the inputs, the kept rollup and the reports.

    ``history_start`` is the first week of the rollup.
    """

    REPORTS = ("brand_lifecycle", "cuisine_lifecycle", "brand_churn")

    def __init__(self, spark: SparkSession, schema: str, folder: str, history_start: dt.date, rules: ReportRules = ReportRules()):
        self.spark, self.schema, self.folder, self.rules = spark, schema, folder, rules
        self.history_start = dates.require_monday(history_start)
        self.inputs = Sources(spark, f"catalog:{schema}")
        self.arrivals = f"{folder}/arrivals"
        self.rollup = WeeklyTable(spark, f"{schema}.rollup", f"{folder}/rollup", ROLLUP)

    def _store_arrivals(self, run_day: dt.date, previous_run: dt.date | None) -> None:
        """Sort what has landed since the run before by order week and by the Monday it is there for.

        Later steps open only the order weeks they need, instead of all bookings. Where a row goes depends
        on the row alone, so a run that is repeated replaces what it stored.
        """
        bookings, landed = self.inputs.bookings(), F.col("ingested_at")
        rows = bookings.where(landed <= dates.instant(f"{run_day} 00:00:00"))
        if previous_run is not None and read_if_stored(self.spark, self.arrivals) is not None:
            rows = rows.where(landed > dates.instant(f"{previous_run} 00:00:00"))
        day = dates.order_date(bookings)
        rows = rows.where(day >= F.lit(self.history_start)).withColumns({PARTITION: dates.week_start(day), LANDED: dates.next_monday(landed)})
        by_week = clustered(rows.drop("ingested_at")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_week.partitionBy(PARTITION, LANDED).parquet(self.arrivals)

    def _arrived(self, until: dt.date, first_week: dt.date, last_week: dt.date) -> DataFrame:
        """Bookings dated in a closed range of weeks that landed up to midnight UTC of a Monday."""
        kept = [f for f in self.inputs.bookings().schema.fields if f.name != "ingested_at"]
        columns = T.StructType([*kept, T.StructField(PARTITION, T.DateType()), T.StructField(LANDED, T.DateType())])
        rows = self.spark.read.schema(columns).parquet(self.arrivals)
        return rows.where(F.col(PARTITION).between(F.lit(first_week), F.lit(last_week)) & (F.col(LANDED) <= F.lit(until)))

    def refresh_rollup(self, run_day: dt.date, previous_run: dt.date | None = None) -> list[dt.date]:
        """Bring the kept rollup up to what had arrived by ``run_day``; returns the weeks that were rewritten.

        These are the week that just ended and every earlier one that orders were added to since
        ``previous_run``. Only orders dated in these weeks are read. Without a previous run, all weeks count.
        """
        week = dates.add_weeks(dates.require_monday(run_day), -1)
        self._store_arrivals(run_day, previous_run)
        orders = self._qualifying(self._arrived(run_day, self.history_start, week))
        weeks = dates.mondays(self.history_start, week)
        if previous_run is not None:
            found = orders.where(F.col(LANDED) > F.lit(previous_run)).select(PARTITION).distinct().collect()
            weeks = sorted({row[0] for row in found} | {week})
        orders = orders.where(F.col(PARTITION).isin(weeks)).drop(PARTITION, LANDED)
        self.rollup.replace(aggregate_rollup(attach_merchants(orders, self.inputs.merchants())), weeks)
        return weeks

    def _qualifying(self, bookings: DataFrame) -> DataFrame:
        return bookings.where((F.col("city_id") == self.rules.city_id) & (F.col("booking_state_simple") == self.rules.state))

    def publish_reports(self, run_day: dt.date) -> None:
        """Make and store the three reports of the week that ended before ``run_day``, for which the rollup was refreshed.

        Current and earlier orders come from the kept rollup, first orders from the bookings that had arrived.
        """
        week, rules = dates.add_weeks(dates.require_monday(run_day), -1), self.rules
        kept = self.rollup.weeks(dates.add_weeks(week, -rules.lookback_weeks), week)
        firsts = first_order_rows(self._arrived(run_day, week, week), self.inputs.first_bookings(), self.inputs.merchants(), week).checkpoint()

        def matrix(segment: Segment) -> DataFrame:
            return reports.week_matrix(kept, firsts, week, segment, rules.active_days, rules.lookback_weeks)

        def store(name: str, df: DataFrame) -> None:
            self.report(name, df.schema).replace(df, [week])

        def brands() -> None:
            made = matrix(BRAND).checkpoint()
            store("brand_lifecycle", reports.lifecycle_part(made, week, BRAND))
            store("brand_churn", reports.churn_part(made, week, BRAND))

        _at_once([brands, lambda: store("cuisine_lifecycle", reports.lifecycle_part(matrix(CUISINE), week, CUISINE))])

    def restate_reports(self, first_week: dt.date, last_week: dt.date) -> DataFrame:
        """Make the reports of these weeks again from all bookings there are, and replace the weeks that differ.

        What was published first stays in ``<report>_published``. Returns the
        report rows that differ, see ``report_differences``; run again without new
        bookings, it finds none and changes nothing.
        """
        rules, src = self.rules, self.inputs
        rollup = weekly_rollup(src.bookings(), src.merchants(), dates.add_weeks(first_week, -rules.lookback_weeks), last_week, rules.city_id, rules.state)
        made = _reports_of_weeks(rollup.checkpoint(), src.bookings(), src.first_bookings(), src.merchants(), first_week, last_week, rules)
        found = []
        for name, df in made.items():
            current = self.report(name, df.schema)
            new = df.select(*self.spark.table(current.name).columns).checkpoint()
            changed = report_differences(name, current.weeks(first_week, last_week), new).checkpoint()
            weeks = sorted(row.week_of for row in changed.select("week_of").distinct().collect())
            published = self.report(f"{name}_published", new.schema)
            for week in weeks:
                place = current.place(week)
                if place is not None:
                    published.keep_first(week, place)
            if weeks:
                current.replace(new, weeks)
            found.append(changed)
        return reduce(DataFrame.unionByName, found)

    def report(self, name: str, columns: T.StructType) -> WeeklyTable:
        """The table of published reports ``name``."""
        return WeeklyTable(self.spark, f"{self.schema}.{name}", f"{self.folder}/{name}", columns)


def report_differences(name: str, published: DataFrame, restated: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Rows of a report that two versions of it don't share, by segment (the first column) and week.

    ``change`` is ``removed``, ``added`` or ``changed``: another count, or a sum
    that differs by more than ``tolerance`` of its size or is null on one side only.
    Customers and summed orders are null on a side without the row.
    """
    segment, week = published.columns[0], PARTITION
    values = [f for f in published.schema.fields if not isinstance(f.dataType, T.DateType) and f.name != segment]

    def side(rows: DataFrame) -> DataFrame:
        orders = reduce(add, [F.coalesce(F.col(f.name), F.lit(0)) for f in values if f.name.endswith("no_of_orders")])
        return rows.select(
            F.col(segment).isNull().alias("no_segment"),
            F.coalesce(F.col(segment), F.lit("")).alias("segment"),
            F.col(week).alias("week_of"),
            F.struct(F.col("distinct_pax_id").alias("customers"), orders.alias("orders"), *[f.name for f in values]).alias("row"),
        )

    keys = ["no_segment", "segment", "week_of"]
    old, new = side(published).withColumnRenamed("row", "old"), side(restated).withColumnRenamed("row", "new")

    def differs(field: T.StructField) -> Column:
        a, b = F.col(f"old.{field.name}"), F.col(f"new.{field.name}")
        if isinstance(field.dataType, T.DoubleType):
            return (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return ~a.eqNullSafe(b)

    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").when(reduce(or_, map(differs, values)), "changed")
    return (
        old.join(new, keys, "full")
        .select(
            F.lit(name).alias("report"),
            F.when(~F.col("no_segment"), F.col("segment")).alias("segment"),
            "week_of",
            change.alias("change"),
            F.col("old.customers").alias("published_customers"),
            F.col("new.customers").alias("restated_customers"),
            F.col("old.orders").cast("long").alias("published_orders"),
            F.col("new.orders").cast("long").alias("restated_orders"),
        )
        .where("change IS NOT NULL")
    )


def _reports_of_weeks(
    rollup: DataFrame, bookings: DataFrame, first_bookings: DataFrame, merchants: DataFrame, first_week: dt.date, last_week: dt.date, rules: ReportRules
) -> dict[str, DataFrame]:
    """The three reports of a range of weeks by name, each made in one pass."""
    firsts, limits = (bookings, first_bookings, merchants, first_week, last_week), (rules.active_days, rules.lookback_weeks)
    return {
        "brand_lifecycle": backfill.lifecycle_backfill(rollup, *firsts, BRAND, *limits).withColumn(PARTITION, F.col("week_of")),
        "cuisine_lifecycle": backfill.lifecycle_backfill(rollup, *firsts, CUISINE, *limits).withColumn(PARTITION, F.col("week_of")),
        "brand_churn": backfill.churn_backfill(rollup, first_week, last_week, BRAND, *limits),
    }


def backfill_reports(
    tables: CommittedTables,
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    rules: ReportRules = ReportRules(),
    weeks_at_once: int = 13,
) -> DataFrame:
    """Store the rollup and the three reports of every report week from ``first_week`` to ``last_week``.

    Both must be Mondays. ``weeks_at_once`` report weeks are made in one pass and
    become current together with the rollup weeks they needed, so a run that
    stops loses at most these; started again with the same arguments, it skips
    what is done. Returns ``output, partition_date, rows`` for every stored week of this range.
    """
    report_weeks = dates.mondays(dates.require_monday(first_week), dates.require_monday(last_week))
    earliest = dates.add_weeks(first_week, -rules.lookback_weeks)
    request = request_key("reports", first_week, last_week, rules)
    todo = sorted(set(report_weeks) - tables.finished(request, "brand_churn"))
    for start in range(0, len(todo), weeks_at_once):
        weeks = todo[start : start + weeks_at_once]
        low, high = weeks[0], weeks[-1]
        batch = tables.batch(request)
        missing = sorted(set(dates.mondays(earliest, high)) - tables.finished(request, "rollup"))
        if missing:
            batch.write("rollup", weekly_rollup(bookings, merchants, missing[0], missing[-1], rules.city_id, rules.state), missing)
        rollup = batch.read("rollup", ROLLUP, dates.add_weeks(low, -rules.lookback_weeks), high)
        made = _reports_of_weeks(rollup, bookings, first_bookings, merchants, low, high, rules)
        _at_once([lambda name=name, df=df: batch.write(name, df, weeks) for name, df in made.items()])
        batch.commit()
    stored = tables.entries().where(F.col("request") == request)
    return stored.select("output", F.col("week").alias(PARTITION), "rows")
