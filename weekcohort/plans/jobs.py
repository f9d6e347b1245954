"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads ``bookings``, ``merchants``, ``first_bookings``,
``merchant_updates`` or ``cities`` from ``<root>/<name>.parquet``, or from the
catalog schema that a root like ``catalog:sales`` names (checking columns and
types on read), runs one report or maintenance task with the
settings in ``JobSettings`` and returns the result as a DataFrame. Jobs that
store tables write them under a fresh folder of the cluster's shared folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators import lifecycle as lc
from weekcohort.operators import kpis, outlets, quality, retention
from weekcohort.operators.rollup import RollupSource, aggregate_rollup, qualifying_bookings
from weekcohort.operators.rollup import weekly_rollup as build_rollup
from weekcohort.operators.segments import BRAND, CUISINE
from weekcohort.plans import backfill, reports, runs
from weekcohort.sources import ingest, store
from weekcohort.sources.keyed import KeyedTable
from weekcohort.sources import tables as tables_mod
from weekcohort.sources.schemas import BOOKINGS, ROLLUP
from weekcohort.sources.schemas import SOURCES as SOURCE_SCHEMAS
from weekcohort.sources.tables import Sources


@dataclass(frozen=True)
class JobSettings:
    """Run parameters of the standard weekly jobs."""

    history_start: dt.date = dt.date(2025, 3, 3)
    history_end: dt.date = dt.date(2025, 10, 20)
    report_week: dt.date = dt.date(2025, 6, 2)
    backfill_first: dt.date = dt.date(2025, 4, 28)
    backfill_last: dt.date = dt.date(2025, 10, 20)
    city_id: int = 10
    state: str = "COMPLETED"
    active_days: int = 28
    lookback_weeks: int = 8


DEFAULT = JobSettings()


def _report_rollup(src: Sources, week: dt.date, s: JobSettings) -> RollupSource:
    """The rollup a report for ``week`` reads, built per stage for exactly the weeks it needs."""
    return RollupSource(src.bookings(), src.merchants(), s.city_id, s.state)


def _history_rollup(src: Sources, s: JobSettings) -> DataFrame:
    return build_rollup(src.bookings(), src.merchants(), s.history_start, s.history_end, s.city_id, s.state)


def _store_week(df: DataFrame, spark: SparkSession, name: str, week: dt.date) -> DataFrame:
    """Store a one-week report under ``partition_date`` = ``week`` and return it read back."""
    path = store.new_run_dir(spark, name)
    stored = df if "partition_date" in df.columns else df.withColumn("partition_date", F.lit(week))
    store.write_weeks(stored, path, [week])
    back = store.read_weeks(spark, path, week, week)
    return back.select(*df.columns)


# --- the rollup ---------------------------------------------------------------


def _store_history_rollup(spark: SparkSession, src: Sources, s: JobSettings, city_id: int | None, name: str) -> DataFrame:
    """Store the requested history weeks, then return them read back plus the one-day trailing week.

    Consumers read the stored partitions instead of recomputing the rollup
    from bookings; the trailing week (the Monday after the last requested
    week) is built from that single day's bookings.
    """
    path = store.new_run_dir(spark, name)
    rollup = build_rollup(src.bookings(), src.merchants(), s.history_start, s.history_end, city_id, s.state)
    store.write_weeks(rollup, path, dates.mondays(s.history_start, s.history_end))
    tail = RollupSource(src.bookings(), src.merchants(), city_id, s.state).days(
        *[dates.add_weeks(dates.monday_of(s.history_end), 1)] * 2
    )
    return store.read_weeks(spark, path, schema=ROLLUP).unionByName(tail.select(*ROLLUP.fieldNames()))


def weekly_rollup(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Weekly city rollup over the history; stores the requested weeks and returns all rows.

    The returned rows include the one-day week after the last requested week;
    the stored table holds only the requested weeks.
    """
    return _store_history_rollup(spark, Sources(spark, root), s, s.city_id, "weekly_rollup")


def weekly_rollup_all_cities(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The weekly rollup of every city at once; stores the requested weeks and returns all rows."""
    return _store_history_rollup(spark, Sources(spark, root), s, None, "weekly_rollup_all_cities")


# --- lifecycle stages for one report week --------------------------------------


def first_order_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), s.report_week, BRAND)


def first_order_by_cuisine(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), s.report_week, CUISINE)


def cuisine_tags_current_week(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return lc.current_week_rows(_report_rollup(src, s.report_week, s), s.report_week, CUISINE)


def current_week_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    week = s.report_week
    current = lc.current_week_rows(_report_rollup(src, week, s), week, BRAND)
    cohort = lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), week, BRAND)
    return lc.flag_current_week(current, cohort, BRAND)


def current_week_by_cuisine(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    week = s.report_week
    current = lc.current_week_rows(_report_rollup(src, week, s), week, CUISINE)
    cohort = lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), week, CUISINE)
    return lc.flag_current_week(current, cohort, CUISINE)


def lookback_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return lc.lookback(_report_rollup(src, s.report_week, s), s.report_week, BRAND, s.lookback_weeks)


def lookback_by_cuisine(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return lc.lookback(_report_rollup(src, s.report_week, s), s.report_week, CUISINE, s.lookback_weeks)


_LABEL_COLUMNS = ["pax_label", "current_no_of_orders", "current_gmv_usd", "current_promo_expense_usd",
                  "past_no_of_orders", "past_gmv_usd", "past_promo_expense_usd"]
_LAPSED_COLUMNS = ["pax_label", "past_no_of_orders", "past_gmv_usd", "past_promo_expense_usd"]


def _label_by(spark: SparkSession, root: str, s: JobSettings, segment) -> DataFrame:
    src = Sources(spark, root)
    week = s.report_week
    dates.require_monday(week)
    cohort = lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), week, segment)
    labelled = lc.label_current(_report_rollup(src, week, s), cohort, week, segment, s.active_days, s.lookback_weeks)
    return labelled.select(*segment.keys, "week_of", *_LABEL_COLUMNS)


def label_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return _label_by(spark, root, s, BRAND)


def label_by_cuisine(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return _label_by(spark, root, s, CUISINE)


def _lapsed_by(spark: SparkSession, root: str, s: JobSettings, segment) -> DataFrame:
    src = Sources(spark, root)
    week = dates.require_monday(s.report_week)
    lapsed = lc.label_lapsed(_report_rollup(src, week, s), week, segment, s.active_days, s.lookback_weeks)
    return lapsed.select(*segment.keys, *_LAPSED_COLUMNS)


def lapsed_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return _lapsed_by(spark, root, s, BRAND)


def lapsed_by_cuisine(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return _lapsed_by(spark, root, s, CUISINE)


# --- weekly reports -------------------------------------------------------------


def _lifecycle_report(spark: SparkSession, root: str, s: JobSettings) -> DataFrame:
    src = Sources(spark, root)
    week = s.report_week
    return reports.brand_lifecycle(
        _report_rollup(src, week, s), src.bookings(), src.first_bookings(), src.merchants(), week, s.active_days, s.lookback_weeks
    )


def brand_lifecycle(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Brand lifecycle mix of the report week, stored under its ``partition_date``."""
    return _store_week(_lifecycle_report(spark, root, s), spark, "brand_lifecycle", s.report_week)


def _cuisine_report(spark: SparkSession, root: str, s: JobSettings, distinct_tags: bool) -> DataFrame:
    src = Sources(spark, root)
    week = s.report_week
    return reports.cuisine_lifecycle(
        _report_rollup(src, week, s), src.bookings(), src.first_bookings(), src.merchants(), week,
        distinct_tags, s.active_days, s.lookback_weeks,
    )


def cuisine_lifecycle(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Cuisine lifecycle mix of the report week, stored under the week."""
    return _store_week(_cuisine_report(spark, root, s, False), spark, "cuisine_lifecycle", s.report_week)


def cuisine_lifecycle_distinct_tags(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return _cuisine_report(spark, root, s, True)


def _churn_report(spark: SparkSession, root: str, s: JobSettings) -> DataFrame:
    src = Sources(spark, root)
    return reports.brand_churn(_report_rollup(src, s.report_week, s), s.report_week, s.active_days, s.lookback_weeks)


def brand_churn(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Brand churn of the report week, stored under its ``partition_date``."""
    return _store_week(_churn_report(spark, root, s), spark, "brand_churn", s.report_week)


def cuisine_churn(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return reports.cuisine_churn(_report_rollup(src, s.report_week, s), s.report_week, s.active_days, s.lookback_weeks)


def platform_lifecycle(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    week = s.report_week
    return reports.platform_lifecycle(
        _report_rollup(src, week, s), src.bookings(), src.first_bookings(), src.merchants(), week, s.active_days, s.lookback_weeks
    )


def lifecycle_reconciliation(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return reports.lifecycle_reconciliation(_lifecycle_report(spark, root, s))


# --- stored rollup maintenance --------------------------------------------------


def rollup_week_range(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Store the history rollup, then read weeks 2025-05-05..2025-05-26 back (only their partitions)."""
    src = Sources(spark, root)
    path = store.new_run_dir(spark, "rollup")
    store.write_weeks(_history_rollup(src, s), path, dates.mondays(s.history_start, s.history_end))
    return store.read_weeks(spark, path, dt.date(2025, 5, 5), dt.date(2025, 5, 26), ROLLUP)


def rollup_backfill(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Store the rollup of every history week in one job and return the stored table read back."""
    src = Sources(spark, root)
    path = store.new_run_dir(spark, "rollup_backfill")
    runs.refresh_rollup(src.bookings(), src.merchants(), path, s.history_start, s.history_end, s.city_id, s.state)
    return store.read_weeks(spark, path, schema=ROLLUP)


def rollup_resume_after_stop(spark: SparkSession, root: str, s: JobSettings = DEFAULT, weeks_before_stop: int = 11) -> DataFrame:
    """A backfill that stops after some committed weeks and is started again with the same request.

    The first call commits ``weeks_before_stop`` weeks and returns; the second
    skips them (per the progress log) and commits the rest.
    """
    src = Sources(spark, root)
    path = store.new_run_dir(spark, "rollup_resume")
    weeks = dates.mondays(s.history_start, s.history_end)
    request = store.request_key("rollup", s.history_start, s.history_end, s.city_id, s.state)

    def run(limit: int | None) -> list[dt.date]:
        rollup = build_rollup(src.bookings(), src.merchants(), s.history_start, s.history_end, s.city_id, s.state)
        return store.write_weeks_resumable(rollup, path, weeks, request, max_weeks=limit)

    first = run(weeks_before_stop)
    second = run(None)
    if set(first) & set(second) or set(first) | set(second) != set(weeks):
        raise RuntimeError("resumed backfill redid or skipped weeks")
    return store.read_committed_weeks(spark, path, ROLLUP)


def rollup_late_refresh(spark: SparkSession, root: str, s: JobSettings = DEFAULT, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """Store the rollup as of ``cutoff``, then rewrite only the weeks touched by rows ingested later."""
    src = Sources(spark, root)
    path = store.new_run_dir(spark, "rollup_late")
    bookings = src.bookings()
    early = bookings.where(F.col("ingested_at") <= dates.instant(cutoff))
    all_weeks = dates.mondays(s.history_start, dates.add_weeks(s.history_end, 1))
    store.write_weeks(build_rollup(early, src.merchants(), s.history_start, s.history_end, s.city_id, s.state), path, all_weeks)
    return runs.late_refresh(spark, bookings, src.merchants(), path, s.history_start, s.history_end, cutoff, s.city_id, s.state)


def rollup_reconciliation(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Store the rollup, read it back and check it against the bookings week by week (fails on a mismatch)."""
    src = Sources(spark, root)
    path = store.new_run_dir(spark, "rollup_check")
    all_weeks = dates.mondays(s.history_start, dates.add_weeks(s.history_end, 1))
    store.write_weeks(_history_rollup(src, s), path, all_weeks)
    stored = store.read_weeks(spark, path, schema=ROLLUP)
    report = runs.reconcile_rollup(src.bookings(), stored, s.history_start, s.history_end, s.city_id, s.state)
    return runs.require_reconciled(report)


def weekly_report_run(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The weekly entry point for the report week: refresh rollup weeks W-8..W, store the three reports."""
    src = Sources(spark, root)
    base = store.new_run_dir(spark, "weekly_run")
    return runs.weekly_report_run(
        spark, src.bookings(), src.first_bookings(), src.merchants(), base, s.report_week,
        s.city_id, s.state, s.active_days, s.lookback_weeks,
    )


# --- report backfills and history ----------------------------------------------


def _backfill_rollup(src: Sources, s: JobSettings) -> DataFrame:
    first = dates.add_weeks(s.backfill_first, -s.lookback_weeks)
    return build_rollup(src.bookings(), src.merchants(), first, s.backfill_last, s.city_id, s.state)


def _store_weeks(df: DataFrame, spark: SparkSession, name: str, weeks: list[dt.date], week_column: str) -> DataFrame:
    path = store.new_run_dir(spark, name)
    stored = df if "partition_date" in df.columns else df.withColumn("partition_date", F.col(week_column))
    store.write_weeks(stored, path, weeks)
    return store.read_weeks(spark, path).select(*df.columns)


def brand_lifecycle_backfill(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    report = backfill.lifecycle_backfill(
        _backfill_rollup(src, s), src.bookings(), src.first_bookings(), src.merchants(),
        s.backfill_first, s.backfill_last, BRAND, s.active_days, s.lookback_weeks,
    ).withColumn("partition_date", F.col("week_of"))
    return _store_weeks(report, spark, "brand_lifecycle_backfill", dates.mondays(s.backfill_first, s.backfill_last), "week_of")


def cuisine_lifecycle_backfill(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    report = backfill.lifecycle_backfill(
        _backfill_rollup(src, s), src.bookings(), src.first_bookings(), src.merchants(),
        s.backfill_first, s.backfill_last, CUISINE, s.active_days, s.lookback_weeks,
    )
    return _store_weeks(report, spark, "cuisine_lifecycle_backfill", dates.mondays(s.backfill_first, s.backfill_last), "week_of")


def brand_churn_backfill(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    report = backfill.churn_backfill(_backfill_rollup(src, s), s.backfill_first, s.backfill_last, BRAND, s.active_days, s.lookback_weeks)
    return _store_weeks(report, spark, "brand_churn_backfill", dates.mondays(s.backfill_first, s.backfill_last), "time_period")


def customer_label_history(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return backfill.label_history(
        _backfill_rollup(src, s), src.bookings(), src.first_bookings(), src.merchants(),
        s.backfill_first, s.backfill_last, BRAND, s.active_days, s.lookback_weeks,
    )


def label_transitions_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    history = customer_label_history(spark, root, s)
    return backfill.label_transitions(history, dates.add_weeks(s.backfill_first, 1), s.backfill_last, BRAND)


def label_threshold_sweep(
    spark: SparkSession, root: str, s: JobSettings = DEFAULT, thresholds: tuple[int, ...] = (7, 14, 21, 28, 35, 42, 49)
) -> DataFrame:
    src = Sources(spark, root)
    week = dates.require_monday(s.report_week)
    rollup = _report_rollup(src, week, s)
    cohort = lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), week, BRAND)
    labelled = lc.label_current(rollup, cohort, week, BRAND, s.active_days, s.lookback_weeks)
    lapsed = lc.label_lapsed(rollup, week, BRAND, s.active_days, s.lookback_weeks)
    return reports.threshold_sweep(labelled, lapsed, list(thresholds))


def gap_distribution_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    week = dates.require_monday(s.report_week)
    cohort = lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), week, BRAND)
    labelled = lc.label_current(_report_rollup(src, week, s), cohort, week, BRAND, s.active_days, s.lookback_weeks)
    return reports.gap_distribution(labelled)


# --- ingest and source checks ---------------------------------------------------


def source_schema_check(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Columns, types, row and NULL counts of the five input tables; fails on a missing or mistyped column."""
    tables = {}
    for name, expected in SOURCE_SCHEMAS.items():
        df = tables_mod.open_table(spark, root, name)
        tables_mod.check_columns(df, expected, name)
        tables[name] = df
    return tables_mod.schema_report(tables)


def bookings_ingest(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Store accepted bookings partitioned by order week and rejected ones in a quarantine; return the accepted rows."""
    bookings = Sources(spark, root).bookings()
    base = store.new_run_dir(spark, "ingest")
    ingest.write_ingest(bookings, f"{base}/bookings", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/bookings").select(*BOOKINGS.fieldNames())


def bookings_quarantine(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return ingest.quarantined(Sources(spark, root).bookings())


def bookings_latest(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """One row per booking code (latest copy), stored hash-partitioned and sorted by code, read back."""
    latest = ingest.latest_copies(Sources(spark, root).bookings())
    path = store.new_run_dir(spark, "bookings_latest")
    latest.repartition("booking_code").sortWithinPartitions("booking_code").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_bookings_report(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return ingest.duplicate_report(Sources(spark, root).bookings())


# --- data quality -----------------------------------------------------------------


def late_rows_by_week(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return quality.late_rows_by_week(src.bookings(), src.cities())


def booking_quality_by_week(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return quality.booking_quality_by_week(src.bookings(), src.merchants(), src.cities())


def fx_rate_anomalies(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return quality.fx_rate_anomalies(Sources(spark, root).bookings())


def first_bookings_audit(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return quality.first_bookings_audit(src.bookings(), src.first_bookings())


def unknown_merchant_bookings(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return quality.unknown_merchant_bookings(src.bookings(), src.merchants(), src.merchant_updates())


def city_weekly_kpis(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    last_day = dates.add_weeks(dates.monday_of(s.history_end), 1) - dt.timedelta(days=1)
    return quality.city_weekly_kpis(Sources(spark, root).bookings(), s.history_start, last_day, s.state)


# --- the outlet dimension over time -------------------------------------------------


def merchant_snapshot_as_of(spark: SparkSession, root: str, s: JobSettings = DEFAULT, moment: str = "2025-07-01 00:00:00") -> DataFrame:
    """The outlet dimension as of ``moment`` (UTC): the stored snapshot, with changed outlets updated in place."""
    src = Sources(spark, root)
    table = KeyedTable(spark, store.new_run_dir(spark, "merchants_as_of"), "merchant_id", outlets.STATE)
    table.create(outlets.snapshot_state(src.merchants()))
    table.upsert(src.merchant_updates().where(F.col("changed_at") <= dates.instant(moment)), outlets.changed_state)
    return outlets.standing_outlets(table.read())


def merchant_versions(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Outlet versions with validity intervals, stored keyed by outlet and version and read back."""
    src = Sources(spark, root)
    history = outlets.versions(src.merchants(), src.merchant_updates())
    path = store.new_run_dir(spark, "merchant_versions")
    history.repartition("merchant_id").sortWithinPartitions("merchant_id", "version_no").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*history.columns)


def merchant_brand_changes(spark: SparkSession, root: str, s: JobSettings = DEFAULT, moment: str = "2025-10-27 00:00:00") -> DataFrame:
    """Outlets renamed after the snapshot, with the rollup orders that carry the old brand."""
    src = Sources(spark, root)
    merchants = src.merchants()
    changed = outlets.brand_changes(merchants, outlets.snapshot_as_of(merchants, src.merchant_updates(), moment))
    orders = (
        qualifying_bookings(src.bookings(), s.history_start, s.history_end, s.city_id, s.state)
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("rollup_orders"))
    )
    return changed.join(orders, on="merchant_id", how="left").select(
        "merchant_id", "business_name_before", "business_name_after", F.coalesce("rollup_orders", F.lit(0)).cast("long").alias("rollup_orders")
    )


def merchant_cuisine_tags(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return outlets.cuisine_tags(Sources(spark, root).merchants())


def cuisine_tag_catalog(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return outlets.tag_catalog(outlets.cuisine_tags(Sources(spark, root).merchants()))


def brand_name_variants(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return outlets.brand_name_variants(Sources(spark, root).merchants())


def weekly_rollup_point_in_time(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The weekly rollup where each order carries the brand and cuisine text valid when it was placed."""
    src = Sources(spark, root)
    orders = qualifying_bookings(src.bookings(), s.history_start, s.history_end, s.city_id, s.state)
    history = outlets.versions(src.merchants(), src.merchant_updates())
    return aggregate_rollup(outlets.attach_versions(orders, history, src.cities()))


# --- weekly KPIs, sketches and top lists ---------------------------------------------


def _history_last_day(s: JobSettings) -> dt.date:
    return dates.add_weeks(dates.monday_of(s.history_end), 1) - dt.timedelta(days=1)


def brand_weekly_kpis(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return kpis.weekly_kpis(_history_rollup(Sources(spark, root), s), "business_name")


def cuisine_weekly_kpis(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return kpis.weekly_kpis(_history_rollup(Sources(spark, root), s), "cuisine", promo_share=False)


def approx_customers_by_brand_week(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    sketches = kpis.customer_sketches(_history_rollup(Sources(spark, root), s), "business_name")
    return kpis.approx_customers(sketches, "business_name")


def approx_customers_by_cuisine_week(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    sketches = kpis.customer_sketches(_history_rollup(Sources(spark, root), s), "cuisine")
    return kpis.approx_customers(sketches, "cuisine")


def approx_order_value_quantiles(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    return kpis.order_value_quantiles(Sources(spark, root).bookings(), s.history_start, _history_last_day(s), s.state)


def top_brands_by_new_customers(spark: SparkSession, root: str, s: JobSettings = DEFAULT, k: int = 5) -> DataFrame:
    src = Sources(spark, root)
    firsts = lc.first_order_rows(src.bookings(), src.first_bookings(), src.merchants(), s.history_start, dates.monday_of(s.history_end))
    return kpis.top_per_week(kpis.new_customers_by_brand(firsts), "new_customers", "business_name", k)


def top_cuisines_by_gmv(spark: SparkSession, root: str, s: JobSettings = DEFAULT, k: int = 10) -> DataFrame:
    weekly = kpis.weekly_kpis(_history_rollup(Sources(spark, root), s), "cuisine", promo_share=False)
    ranked = weekly.where(dates.weeks_between("week_of", s.history_start, s.history_end) & F.col("gmv_usd").isNotNull())
    return kpis.top_per_week(ranked, "gmv_usd", "cuisine", k).select("week_of", "rank", "cuisine", "gmv_usd")


def new_customer_retention(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    src = Sources(spark, root)
    return retention.retention_cohorts(src.bookings(), src.first_bookings(), s.history_start, _history_last_day(s), 12, s.state)


def first_order_reorder_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT, last_first_order: dt.date = dt.date(2025, 9, 28)) -> DataFrame:
    src = Sources(spark, root)
    return retention.first_order_reorders(
        src.bookings(), src.first_bookings(), src.merchants(), s.history_start, last_first_order, s.active_days, s.state
    )


def approx_brand_customers_over_history(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Approximate distinct customers per brand over all history weeks, by unioning the weekly sketches.

    The weekly sketches are what a dashboard stores; any range of weeks is
    answered from them without rereading the rollup.
    """
    sketches = kpis.customer_sketches(_history_rollup(Sources(spark, root), s), "business_name")
    return kpis.approx_customers_over_weeks(sketches, s.history_start, dates.add_weeks(s.history_end, 1), "business_name")


def cuisine_label_history(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Every customer-cuisine lifecycle label of every report week, current and lapsed."""
    src = Sources(spark, root)
    return backfill.label_history(
        _backfill_rollup(src, s), src.bookings(), src.first_bookings(), src.merchants(),
        s.backfill_first, s.backfill_last, CUISINE, s.active_days, s.lookback_weeks,
    )
