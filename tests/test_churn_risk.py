"""Churn scores against what happened afterwards, and their outcome against the label rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from weekcohort.operators import churn_risk
from weekcohort.operators.rollup import weekly_rollup
from weekcohort.operators.segments import BRAND
from weekcohort.plans import customer_jobs, jobs
from weekcohort.sources.tables import Sources

WEEK, S = dt.date(2025, 9, 15), jobs.DEFAULT


def _rollup(spark, root):
    src = Sources(spark, str(root))
    return weekly_rollup(src.bookings(), src.merchants(), S.history_start, S.history_end)


def test_scores_foretell_churn(spark, data_dir):
    # a metric that the session observes elsewhere must not get in the way of scoring
    spark.range(5).observe(Observation(), F.count(F.lit(1)).alias("n")).collect()
    root = data_dir / "sf0.1"
    scores = customer_jobs.churn_risk_score(spark, str(root))
    assert scores.columns == [*churn_risk.PAIR, "churn_probability"]
    report = churn_risk.held_out_report(scores, _rollup(spark, root), S.history_start, WEEK).first()
    assert report.pairs == scores.count() == scores.select(*churn_risk.PAIR).distinct().count()
    assert report.area_under_roc >= 0.80 and abs(report.mean_score - report.churned_share) <= 0.05, report
    assert scores.where("churn_probability BETWEEN 0 AND 1").count() == report.pairs


def test_later_orders_do_not_change_scores(spark, data_dir):
    rollup = _rollup(spark, data_dir / "sf0.01").checkpoint()
    known = rollup.where(F.col("week_of") <= F.lit(WEEK))
    scores = [{tuple(r) for r in churn_risk.churn_risk(r, S.history_start, WEEK).select(*churn_risk.PAIR, F.round("churn_probability", 6)).collect()} for r in (rollup, known)]
    assert scores[0] and scores[0] == scores[1]
