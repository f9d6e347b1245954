"""Exact per-day median rates, checked against a brute-force median on built rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from weekcohort.operators.quality import fx_medians


def built_bookings(spark):
    rng = random.Random(7)
    rows = []
    # Made-up bookings: a busy city-day with many distinct rates, small days,
    # an even-sized day, repeated rates, a mistyped rate and rows that must be skipped.
    for i in range(3001):
        rows.append((10, dt.datetime(2025, 6, 2, 12, 0), round(14000 + rng.random() * 100, 3)))
    for i in range(40):
        rows.append((10, dt.datetime(2025, 6, 3, 9, 0), 14050.0 if i % 3 else 14051.5))
    rows += [(11, dt.datetime(2025, 6, 2, 8, 0), r) for r in (1.3, 1.31, 1.32, 1300.0)]
    rows += [(12, dt.datetime(2025, 6, 2, 8, 0), 4.2)]
    rows += [(12, dt.datetime(2025, 6, 2, 8, 0), None), (12, None, 4.0)]
    return rows, spark.createDataFrame(rows, "city_id int, date_local timestamp_ntz, fx_one_usd double")


def brute_force(rows):
    groups = {}
    for city, ts, rate in rows:
        if ts is not None and rate is not None:
            groups.setdefault((city, ts.date()), []).append(rate)
    return {k: statistics.median(v) for k, v in groups.items()}


@pytest.mark.parametrize("accuracy, margin", [(10_000, None), (100, None), (10_000, 0.0), (1, 0.0)])
def test_median_is_exact_with_or_without_the_band(spark, accuracy, margin):
    rows, bookings = built_bookings(spark)
    got = {(r.city_id, r.order_date): r.median_fx for r in fx_medians(bookings, accuracy, margin).collect()}
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-12), key
