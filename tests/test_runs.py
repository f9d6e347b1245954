"""Scheduled runs over the stored rollup: reruns change nothing, refreshes equal full rebuilds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators.rollup import weekly_rollup
from weekcohort.plans import jobs, runs
from weekcohort.sources import store
from weekcohort.sources.schemas import ROLLUP
from weekcohort.sources.tables import Sources


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_weekly_run_twice_leaves_the_same_stored_data(spark, data_dir):
    src = Sources(spark, str(data_dir / "odd"))
    base = store.new_run_dir(spark, "run-twice")
    week = jobs.DEFAULT.report_week
    args = (spark, src.bookings(), src.first_bookings(), src.merchants(), base, week)
    first = _rows(runs.weekly_report_run(*args))
    stored = {name: _rows(store.read_weeks(spark, f"{base}/{name}")) for name in ("rollup", "brand_lifecycle", "cuisine_lifecycle", "brand_churn")}
    second = _rows(runs.weekly_report_run(*args))
    assert first == second
    for name, rows in stored.items():
        assert _rows(store.read_weeks(spark, f"{base}/{name}")) == rows, name
    assert len([r for r in first if r[0] == "rollup"]) == 9


def test_late_refresh_equals_a_full_rebuild(spark, data_dir):
    s = jobs.DEFAULT
    src = Sources(spark, str(data_dir / "odd"))
    bookings, merchants = src.bookings(), src.merchants()
    path = store.new_run_dir(spark, "late-check")
    cutoff = "2025-07-01 00:00:00"
    weeks = dates.mondays(s.history_start, dates.add_weeks(s.history_end, 1))
    early = bookings.where(F.col("ingested_at") <= dates.instant(cutoff))
    store.write_weeks(weekly_rollup(early, merchants, s.history_start, s.history_end), path, weeks)
    before = {w: _rows(store.read_weeks(spark, path, w, w, ROLLUP)) for w in weeks}
    rewritten = {r["week_of"] for r in runs.late_refresh(spark, bookings, merchants, path, s.history_start, s.history_end, cutoff).collect()}
    full = weekly_rollup(bookings, merchants, s.history_start, s.history_end)
    assert _rows(store.read_weeks(spark, path, schema=ROLLUP)) == _rows(full.select(*ROLLUP.fieldNames()))
    assert rewritten and rewritten != set(weeks)
    for w in set(weeks) - rewritten:
        assert _rows(store.read_weeks(spark, path, w, w, ROLLUP)) == before[w]


def test_reconciliation_fails_on_a_tampered_rollup(spark, data_dir):
    import pytest

    s = jobs.DEFAULT
    src = Sources(spark, str(data_dir / "sf0.01"))
    rollup = weekly_rollup(src.bookings(), src.merchants(), s.history_start, s.history_end)
    tampered = rollup.withColumn("no_of_orders", F.when(F.col("week_of") == dt.date(2025, 6, 2), F.col("no_of_orders") + 1).otherwise(F.col("no_of_orders")))
    report = runs.reconcile_rollup(src.bookings(), tampered, s.history_start, s.history_end)
    with pytest.raises(runs.ReconciliationError):
        runs.require_reconciled(report)
    assert runs.require_reconciled(runs.reconcile_rollup(src.bookings(), rollup, s.history_start, s.history_end)).count() == 34
