"""Erasing customers from stored tables: totals stay, stops change nothing, and a second run finds nobody."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcohort.operators.rollup import weekly_rollup
from weekcohort.plans import erasure, jobs
from weekcohort.sources import store
from weekcohort.sources.commits import Batch, CommittedTables
from weekcohort.sources.tables import Sources
from tests.compare import assert_same_rows

SINCE, S = dt.date(2025, 4, 28), jobs.DEFAULT


def _read(tables, name):
    return tables.read(name, erasure.TABLES[name], dt.date.min, dt.date.max)


def test_erasure_resumes_and_keeps_totals(spark, data_dir, monkeypatch):
    src = Sources(spark, str(data_dir / "odd"))
    tables = CommittedTables(spark, store.new_run_dir(spark, "test-erasure"))
    rollup = weekly_rollup(src.bookings(), src.merchants(), S.history_start, S.history_end)
    erasure.store_customer_tables(tables, src.bookings(), rollup, src.first_bookings())
    before = {name: _read(tables, name).count() for name in erasure.TABLES}

    with monkeypatch.context() as stop:
        stop.setattr(Batch, "commit", lambda self: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_inactive_customers(tables, SINCE)
    assert {name: _read(tables, name).count() for name in erasure.TABLES} == before

    with monkeypatch.context() as broken:
        broken.setattr(erasure, "_without", lambda name, rows, erased: rows)
        with pytest.raises(erasure.CustomersLeft):
            erasure.erase_inactive_customers(tables, SINCE)

    assert {row.table_name for row in erasure.erase_inactive_customers(tables, SINCE).collect()} == set(erasure.TABLES)
    bookings = _read(tables, "bookings")
    assert bookings.count() == before["bookings"]
    known = bookings.where("passenger_id IS NOT NULL").groupBy("passenger_id").agg(F.max("date_local").alias("last"))
    assert known.where(F.col("last").isNull() | (F.col("last") < F.lit(SINCE))).count() == 0
    anew = weekly_rollup(bookings.drop("partition_date"), src.merchants(), S.history_start, S.history_end)
    assert_same_rows(_read(tables, "weekly_rollup"), anew.columns, [tuple(r) for r in anew.collect()])
    assert erasure.erase_inactive_customers(tables, SINCE).count() == 0
