"""The order forecast against the orders placed afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weekcohort.operators.order_forecast import held_out_report, order_forecast
from weekcohort.operators.rollup import weekly_rollup
from weekcohort.plans import customer_jobs, jobs
from weekcohort.sources.tables import Sources

WEEK, S = dt.date(2025, 9, 22), jobs.DEFAULT


def _rollup(spark, root):
    src = Sources(spark, str(root))
    return weekly_rollup(src.bookings(), src.merchants(), S.history_start, S.history_end)


def test_forecast_beats_repeating_the_last_weeks(spark, data_dir):
    # with a few hundred customers, single ones decide the error, so there the forecast only has to be the better one
    for folder, most in (("sf0.01", 1.0), ("sf0.1", 0.85)):
        forecast = customer_jobs.customer_order_forecast(spark, str(data_dir / folder))
        rollup = _rollup(spark, data_dir / folder)
        recent = rollup.where(F.col("week_of").between(F.lit(WEEK - dt.timedelta(weeks=8)), F.lit(WEEK))).select("passenger_id").dropna().distinct()
        report = held_out_report(forecast, rollup, WEEK).first()
        assert report.customers == recent.count() == forecast.join(recent, "passenger_id", "left_semi").count()
        assert report.squared_error <= most * report.repeated_error, (folder, report)
        assert abs(report.expected_orders - report.placed_orders) <= 0.1 * report.placed_orders, (folder, report)
        assert forecast.where("expected_orders >= 0 AND expected_orders < 1e6").count() == report.customers


def test_short_and_empty_histories(spark):
    columns = "passenger_id long, week_of date, no_of_orders long"
    rows = [(1, WEEK, 2), (1, WEEK - dt.timedelta(weeks=3), 1), (2, WEEK - dt.timedelta(weeks=5), 4), (None, WEEK, 9), (3, WEEK + dt.timedelta(weeks=1), 5)]
    found = order_forecast(spark.createDataFrame(rows, columns), WEEK - dt.timedelta(weeks=5), WEEK)
    assert {tuple(r) for r in found.collect()} == {(1, 3.0), (2, 0.0)}
    assert order_forecast(spark.createDataFrame([], columns), S.history_start, WEEK).count() == 0
