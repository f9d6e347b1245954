"""Runnable jobs on how customers move between brands and weeks, and the publication of weekly reports.

Like those in ``weekcohort.plans.jobs``, each takes a Spark session, the folder
or catalog schema of the input tables and optional ``JobSettings``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators import churn_risk, order_forecast
from weekcohort.operators import lifecycle as lc
from weekcohort.operators.activity import rolling_active_customers
from weekcohort.operators.milestones import refreshed_milestones
from weekcohort.operators.movements import churned_destinations, gmv_changes, new_customer_value, not_found_breakdown
from weekcohort.operators.new_outlets import new_outlet_customers as outlet_customers
from weekcohort.operators.overlap import top_brand_pairs
from weekcohort.operators.promotions import promotion_effect
from weekcohort.operators.rates import at_trusted_rates, brand_weeks_at_both_rates, trusted_rates
from weekcohort.operators.rollup import RollupSource, attach_merchants, rollup_date_range, weekly_rollup
from weekcohort.operators.segments import BRAND
from weekcohort.plans import backfill
from weekcohort.plans.erasure import erase_inactive_customers, store_customer_tables
from weekcohort.plans.jobs import DEFAULT, JobSettings
from weekcohort.plans.publishing import ReportRules, WeeklyPublication, backfill_reports
from weekcohort.sources import catalog, store
from weekcohort.sources.commits import CommittedTables
from weekcohort.sources.schemas import FIRST_BOOKINGS, ROLLUP
from weekcohort.sources.tables import CATALOG, Sources

_log = logging.getLogger(__name__)


def _rules(s: JobSettings) -> ReportRules:
    return ReportRules(s.city_id, s.state, s.active_days, s.lookback_weeks)


def _history(src: Sources, s: JobSettings) -> DataFrame:
    return weekly_rollup(src.bookings(), src.merchants(), s.history_start, s.history_end, s.city_id, s.state)


def _stored_history(spark: SparkSession, src: Sources, s: JobSettings) -> DataFrame:
    """The rollup of all history weeks, stored once for jobs that read it several times."""
    path = store.new_run_dir(spark, "history")
    store.write_weeks(_history(src, s), path, dates.mondays(s.history_start, s.history_end))
    return store.read_weeks(spark, path, schema=ROLLUP)


def _published_weeks(spark: SparkSession, root: str, s: JobSettings) -> WeeklyPublication:
    """Run the weekly publication for every Monday of the history, one after the other, each on what had arrived by then."""
    folder = store.new_run_dir(spark, "published")
    schema = root.removeprefix(CATALOG) if root.startswith(CATALOG) else f"published_{folder[-12:]}"
    if not root.startswith(CATALOG):
        catalog.create_schema(spark, schema, folder)
        catalog.register_inputs(spark, schema, root, ["bookings", "merchants", "first_bookings"])
    publication = WeeklyPublication(spark, schema, folder, s.history_start, _rules(s))
    previous = None
    for week in dates.mondays(s.history_start, s.history_end):
        run_day = dates.add_weeks(week, 1)
        publication.refresh_rollup(run_day, previous)
        if week >= s.backfill_first:
            publication.publish_reports(run_day)
        previous = run_day
    return publication


def weekly_reports_as_published(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The brand lifecycle reports of every report week, each as it stood when the week had just ended."""
    return spark.table(f"{_published_weeks(spark, root, s).schema}.brand_lifecycle")


def published_report_restatement(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Report rows that late bookings have made wrong since they were published, after these reports were restated."""
    return _published_weeks(spark, root, s).restate_reports(s.backfill_first, s.backfill_last)


def weekly_report_backfill_run(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Store the rollup and all three reports of every report week; returns the rows stored for each output and week."""
    src = Sources(spark, root)
    tables = CommittedTables(spark, store.new_run_dir(spark, "report_backfill"))
    return backfill_reports(tables, src.bookings(), src.first_bookings(), src.merchants(), s.backfill_first, s.backfill_last, _rules(s))


def brand_pair_overlap(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """The 100 pairs of brands that share the most customers over the whole history."""
    return top_brand_pairs(_history(Sources(spark, root), s))


def rolling_active_customers_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per brand and day, the customers with an order in the 28 days up to it, from the first day with 28 days of history."""
    src = Sources(spark, root)
    last_day = dates.monday_of(s.history_end) + dt.timedelta(days=6)
    bookings = src.bookings()
    made = bookings.where(
        dates.dated_between(bookings, s.history_start, last_day) & (F.col("city_id") == s.city_id) & (F.col("booking_state_simple") == s.state)
    )
    orders = attach_merchants(made, src.merchants()).withColumn("order_date", dates.order_date(bookings))
    return rolling_active_customers(orders, s.history_start + dt.timedelta(days=s.active_days - 1), last_day, s.active_days)


def customer_milestones_refresh(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Store the customer table of first and last bookings, brought up to date, as reports read it; returns it."""
    src = Sources(spark, root)
    path = f"{store.new_run_dir(spark, 'milestones')}/first_bookings.parquet"
    refreshed_milestones(src.first_bookings(), src.bookings(), s.state).write.parquet(path)
    return spark.read.schema(FIRST_BOOKINGS).parquet(path)


def not_found_breakdown_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per brand and report week, where the customers come from that the brand has not seen in eight weeks."""
    src = Sources(spark, root)
    rollup = _stored_history(spark, src, s)
    cohort = lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), s.backfill_first, BRAND, s.backfill_last)
    labels = backfill.label_current_weeks(rollup, cohort, s.backfill_first, s.backfill_last, BRAND, s.active_days, s.lookback_weeks)
    return not_found_breakdown(labels, rollup, cohort, s.lookback_weeks)


def churned_customer_destinations(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per brand, how many of its churned customers order elsewhere in the report week or the four before, and where most do."""
    src = Sources(spark, root)
    rollup = RollupSource(src.bookings(), src.merchants(), s.city_id, s.state)
    lapsed = lc.label_lapsed(rollup, dates.require_monday(s.report_week), BRAND, s.active_days, s.lookback_weeks)
    return churned_destinations(lapsed, rollup.weeks(dates.add_weeks(s.report_week, -(s.active_days // 7)), s.report_week))


def gmv_change_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per brand and report week, the change in GMV by customers gained, won back, kept and lost."""
    return gmv_changes(_history(Sources(spark, root), s), s.backfill_first, s.backfill_last)


def new_customer_value_by_brand(
    spark: SparkSession, root: str, s: JobSettings = DEFAULT, last_first_order: dt.date = dt.date(2025, 8, 4)
) -> DataFrame:
    """Per brand of the first order, what new customers order on the platform in their first 4, 8 and 12 weeks."""
    src = Sources(spark, root)
    return new_customer_value(src.bookings(), src.first_bookings(), src.merchants(), s.history_start, last_first_order, state=s.state)


def churn_risk_score(spark: SparkSession, root: str, s: JobSettings = DEFAULT, week: dt.date = dt.date(2025, 9, 15)) -> DataFrame:
    """The chance that each customer active or yet to order in ``week`` is labelled churned in the five weeks after it.

    The scores are stored. Once these weeks are over, how well the scores foretold them is stored beside them and logged.
    """
    rollup = _stored_history(spark, Sources(spark, root), s)
    path = store.new_run_dir(spark, "churn_risk")
    churn_risk.churn_risk(rollup, s.history_start, week).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    if dates.add_weeks(week, churn_risk.HORIZON_WEEKS) <= s.history_end:
        churn_risk.held_out_report(scores, rollup, s.history_start, week).write.parquet(f"{path}/evaluation")
        _log.info("churn scores of %s against outcomes: %s", week, spark.read.parquet(f"{path}/evaluation").first().asDict())
    return scores


def customer_order_forecast(spark: SparkSession, root: str, s: JobSettings = DEFAULT, week: dt.date = dt.date(2025, 9, 22)) -> DataFrame:
    """The number of orders that each recent customer is expected to place in the four weeks after ``week``.

    The forecast is stored. Once these weeks are over, its error is stored beside it and logged.
    """
    rollup = _stored_history(spark, Sources(spark, root), s)
    path = store.new_run_dir(spark, "order_forecast")
    order_forecast.order_forecast(rollup, s.history_start, week).write.parquet(f"{path}/forecast")
    forecast = spark.read.parquet(f"{path}/forecast")
    if dates.add_weeks(week, order_forecast.HORIZON_WEEKS) <= s.history_end:
        order_forecast.held_out_report(forecast, rollup, week).write.parquet(f"{path}/evaluation")
        _log.info("order forecast of %s against orders: %s", week, spark.read.parquet(f"{path}/evaluation").first().asDict())
    return forecast


def promotion_effect_by_label(spark: SparkSession, root: str, s: JobSettings = DEFAULT, weeks_after: int = 4) -> DataFrame:
    """Per brand and lifecycle label, how often customers with and without a promotion order again within four weeks."""
    src = Sources(spark, root)
    rollup, last = _stored_history(spark, src, s), dates.add_weeks(s.backfill_last, -weeks_after)
    cohort = lc.first_order_cohort(src.bookings(), src.first_bookings(), src.merchants(), s.backfill_first, BRAND, last)
    labels = backfill.label_current_weeks(rollup, cohort, s.backfill_first, last, BRAND, s.active_days, s.lookback_weeks)
    return promotion_effect(labels, rollup, weeks_after)


def new_outlet_customers(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per newly opened outlet, how many of its customers are new, come from other brands or knew the brand."""
    src = Sources(spark, root)
    return outlet_customers(src.bookings(), src.first_bookings(), src.merchants(), src.merchant_updates(), s.history_start, s.state)


def gmv_at_trusted_rates_by_brand(spark: SparkSession, root: str, s: JobSettings = DEFAULT) -> DataFrame:
    """Per brand and week, GMV and promotion as reported and at one trusted exchange rate per currency and day.

    Stores the rates, and a rollup at these rates that reports can read in place of the usual one.
    """
    src = Sources(spark, root)
    path = store.new_run_dir(spark, "trusted_rates")
    first_day, last_day = rollup_date_range(s.history_start, s.history_end)
    trusted_rates(src.bookings(), src.cities(), first_day, last_day).write.parquet(f"{path}/rates")
    bookings = at_trusted_rates(src.bookings(), src.cities(), spark.read.parquet(f"{path}/rates"))
    restated = weekly_rollup(bookings, src.merchants(), s.history_start, s.history_end, s.city_id, s.state)
    store.write_weeks(restated, f"{path}/rollup", dates.mondays(first_day, last_day))
    return brand_weeks_at_both_rates(_history(src, s), store.read_weeks(spark, f"{path}/rollup", schema=ROLLUP))


def inactive_customer_erasure(spark: SparkSession, root: str, s: JobSettings = DEFAULT, since: dt.date = dt.date(2025, 4, 28)) -> DataFrame:
    """Erase customers without bookings ``since`` that day from stored tables; returns what changed per table and week."""
    src = Sources(spark, root)
    tables = CommittedTables(spark, store.new_run_dir(spark, "customer_tables"))
    store_customer_tables(tables, src.bookings(), _history(src, s), src.first_bookings())
    return erase_inactive_customers(tables, since)
