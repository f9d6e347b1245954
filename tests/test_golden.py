"""Hand-built bookings with fully worked expected reports for report week 2024-03-04.

The rows are made up for the test: six outlets of five brands (one outlet id
is missing from the dimension on purpose) and twenty bookings chosen to hit
each label, the gap limits of 28/29/56/57 days, NULL amounts, NULL and
repeated cuisine tags, the one-day week after the requested range, and the
city and state filters.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from weekcohort.operators.rollup import weekly_rollup
from weekcohort.operators.segments import BRAND
from weekcohort.plans import backfill, reports
from weekcohort.sources import store
from weekcohort.sources.schemas import ROLLUP
from weekcohort.sources.schemas import BOOKINGS, FIRST_BOOKINGS, MERCHANTS

W = dt.date(2024, 3, 4)
START, END = dt.date(2024, 1, 1), dt.date(2024, 3, 4)

OUTLETS = [
    (1, "Alpha", "Thai, Noodles"),
    (2, "Alpha", "Thai"),
    (3, "Beta", "Pizza"),
    (4, "Gamma", None),
    (5, "Delta", "Sushi, Sushi"),
    (6, "Echo", "Tea,"),
]

# code, customer, outlet, day, city, state, gmv, promo, fx
ORDERS = [
    ("b01", 1, 1, "2024-03-04", 10, "COMPLETED", 20.0, 2.0, 2.0),
    ("b02", 1, 3, "2024-03-06", 10, "COMPLETED", 30.0, 0.0, 2.0),
    ("b03", 2, 1, "2024-02-05", 10, "COMPLETED", 10.0, 0.0, 1.0),
    ("b04", 2, 1, "2024-03-05", 10, "COMPLETED", 12.0, 1.0, 1.0),
    ("b05", 2, 2, "2024-03-10", 10, "COMPLETED", 8.0, 1.0, 1.0),
    ("b06", 3, 1, "2024-02-04", 10, "COMPLETED", 10.0, 0.0, 1.0),
    ("b07", 3, 2, "2024-03-07", 10, "COMPLETED", 40.0, 4.0, 4.0),
    ("b08", 4, 3, "2024-01-07", 10, "COMPLETED", 10.0, 0.0, 1.0),
    ("b09", 4, 3, "2024-03-08", 10, "COMPLETED", 6.0, None, 1.0),
    ("b10", 5, 3, "2024-02-05", 10, "COMPLETED", 14.0, 2.0, 1.0),
    ("b11", 6, 3, "2024-01-08", 10, "COMPLETED", 16.0, 3.0, 1.0),
    ("b12", 6, 3, "2024-03-05", 10, "CANCELLED", 99.0, 0.0, 1.0),
    ("b13", 5, 3, "2024-03-05", 11, "COMPLETED", 99.0, 0.0, 1.0),
    ("b14", 7, 99, "2024-02-26", 10, "COMPLETED", 5.0, 0.0, 1.0),
    ("b15", 7, 99, "2024-03-05", 10, "COMPLETED", 7.0, 0.0, 1.0),
    ("b16", 8, 5, "2024-03-06", 10, "COMPLETED", 9.0, 1.0, 1.0),
    ("b17", 9, 4, "2024-03-06", 10, "COMPLETED", 11.0, None, 1.0),
    ("b18", 10, 6, "2024-03-09", 10, "COMPLETED", 3.0, 0.0, 1.0),
    ("b19", 5, 3, "2024-03-11", 10, "COMPLETED", 50.0, 0.0, 1.0),
    ("b20", 5, 3, "2024-03-12", 10, "COMPLETED", 60.0, 0.0, 1.0),
]

FIRSTS = [(1, "b01"), (2, "b03"), (3, "b06"), (4, "b08"), (5, "b10"), (6, "b11"), (7, "b14"), (8, "b16"), (9, "b17"), (10, "b18")]


def make_tables(spark, orders=ORDERS, outlets=OUTLETS, firsts=FIRSTS):
    created = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    merchants = spark.createDataFrame(
        [(m, b, f"{b} {m}", c, 10, created) for m, b, c in outlets], MERCHANTS
    )
    rows = []
    for code, pax, outlet, day, city, state, gmv, promo, fx in orders:
        local = dt.datetime.fromisoformat(day) + dt.timedelta(hours=12)
        rows.append((code, pax, outlet, local, city, f"CITY_{city}", state, gmv, promo, fx, created))
    bookings = spark.createDataFrame(rows, BOOKINGS)
    first = spark.createDataFrame([(p, c, None, None, None) for p, c in firsts], FIRST_BOOKINGS)
    return bookings, merchants, first


@pytest.fixture(scope="module")
def tables(spark):
    return make_tables(spark)


def cells(row, prefixes, measures, count_names):
    counts = tuple(row[c] for c in count_names)
    values = tuple(tuple(row[f"{p}_{m}"] for p in prefixes) for m in measures)
    return (row["distinct_pax_id"], counts, *values)


LIFE_PREFIX = ["first_gf_order", "active", "ressurrected", "unknown"]
LIFE_COUNTS = ["first_gf_order_pax", "active_pax", "ressurrected_pax", "unknown_pax"]
LIFE_MEASURES = ["current_no_of_orders", "current_gmv_usd", "current_promo_expense_usd"]


def lifecycle_table(df, key):
    return {r[key]: cells(r, LIFE_PREFIX, LIFE_MEASURES, LIFE_COUNTS) for r in df.collect()}


def test_rollup(spark, tables):
    bookings, merchants, _ = tables
    rows = weekly_rollup(bookings, merchants, START, END).collect()
    assert len(rows) == 17
    assert all(r["no_of_orders"] == 1 and r["min_date_local"] == r["max_date_local"] for r in rows)
    assert sum(r["week_of"] == W for r in rows) == 10
    partial = [r for r in rows if r["week_of"] == dt.date(2024, 3, 11)]
    assert len(partial) == 1 and partial[0]["gmv_usd"] == 50.0
    b01 = [r for r in rows if r["passenger_id"] == 1 and r["business_name"] == "Alpha"][0]
    assert (b01["gmv_usd"], b01["promo_expense_usd"]) == (10.0, 1.0)


def test_brand_lifecycle(spark, tables):
    bookings, merchants, first = tables
    rollup = weekly_rollup(bookings, merchants, START, END)
    got = lifecycle_table(reports.brand_lifecycle(rollup, bookings, first, merchants, W), "business_name")
    assert got == {
        "Alpha": (3, (1, 1, 1, 0), (1, 2, 1, 0), (10, 20, 10, 0), (1, 2, 1, 0)),
        "Beta": (2, (0, 0, 0, 2), (0, 0, 0, 2), (0, 0, 0, 21), (0, 0, 0, 0)),
        "Gamma": (1, (1, 0, 0, 0), (1, 0, 0, 0), (11, 0, 0, 0), (None, 0, 0, 0)),
        "Delta": (1, (1, 0, 0, 0), (1, 0, 0, 0), (9, 0, 0, 0), (1, 0, 0, 0)),
        "Echo": (1, (1, 0, 0, 0), (1, 0, 0, 0), (3, 0, 0, 0), (0, 0, 0, 0)),
        None: (1, (0, 0, 0, 1), (0, 0, 0, 1), (0, 0, 0, 7), (0, 0, 0, 0)),
    }


def test_cuisine_lifecycle(spark, tables):
    bookings, merchants, first = tables
    rollup = weekly_rollup(bookings, merchants, START, END)
    got = lifecycle_table(reports.cuisine_lifecycle(rollup, bookings, first, merchants, W), "cuisine")
    assert got == {
        "Thai": (3, (1, 1, 1, 0), (1, 2, 1, 0), (10, 20, 10, 0), (1, 2, 1, 0)),
        "Noodles": (2, (1, 1, 0, 0), (1, 1, 0, 0), (10, 12, 0, 0), (1, 1, 0, 0)),
        "Pizza": (2, (0, 0, 0, 2), (0, 0, 0, 2), (0, 0, 0, 21), (0, 0, 0, 0)),
        "Sushi": (1, (1, 0, 0, 0), (8, 0, 0, 0), (72, 0, 0, 0), (8, 0, 0, 0)),
        "Tea": (1, (1, 0, 0, 0), (1, 0, 0, 0), (3, 0, 0, 0), (0, 0, 0, 0)),
        "": (1, (1, 0, 0, 0), (1, 0, 0, 0), (3, 0, 0, 0), (0, 0, 0, 0)),
    }
    distinct = lifecycle_table(reports.cuisine_lifecycle(rollup, bookings, first, merchants, W, distinct_tags=True), "cuisine")
    assert distinct["Sushi"] == (1, (1, 0, 0, 0), (1, 0, 0, 0), (9, 0, 0, 0), (1, 0, 0, 0))


def test_brand_churn(spark, tables):
    bookings, merchants, _ = tables
    rollup = weekly_rollup(bookings, merchants, START, END)
    rows = reports.brand_churn(rollup, W).collect()
    got = {r["business_name"]: cells(r, ["yet_to_order", "churn_pax"], ["past_no_of_orders", "past_gmv_usd", "past_promo_expense_usd"], ["yet_to_order_within_28", "churn_pax"]) for r in rows}
    assert got == {"Beta": (2, (1, 1), (1, 1), (14, 16), (2, 3)), None: (1, (1, 0), (1, 0), (5, 0), (0, 0))}
    assert all(r["time_period"] == W and r["partition_date"] == W for r in rows)


def test_non_monday_report_week_is_rejected(spark, tables):
    bookings, merchants, first = tables
    rollup = weekly_rollup(bookings, merchants, START, END)
    with pytest.raises(ValueError):
        reports.brand_lifecycle(rollup, bookings, first, merchants, dt.date(2024, 3, 5))
    with pytest.raises(ValueError):
        reports.brand_churn(rollup, dt.date(2024, 3, 5))


def test_repeated_milestone_row_weights_first_orders_by_k_squared(spark):
    bookings, merchants, first = make_tables(spark, firsts=FIRSTS + [(1, "b01")])
    rollup = weekly_rollup(bookings, merchants, START, END)
    alpha = [r for r in reports.brand_lifecycle(rollup, bookings, first, merchants, W).collect() if r["business_name"] == "Alpha"][0]
    assert alpha["first_gf_order_pax"] == 1 and alpha["first_gf_order_current_no_of_orders"] == 4


def test_zero_rate_raises_or_gives_null(spark):
    orders = [o if o[0] != "b04" else o[:8] + (0.0,) for o in ORDERS]
    bookings, merchants, _ = make_tables(spark, orders=orders)
    with pytest.raises(Exception):
        weekly_rollup(bookings, merchants, START, END).collect()
    rows = weekly_rollup(bookings, merchants, START, END, on_zero_rate="null").where(F.col("min_date_local") == dt.date(2024, 3, 5)).collect()
    b04 = [r for r in rows if r["passenger_id"] == 2][0]
    assert b04["gmv_usd"] is None and b04["no_of_orders"] == 1


def test_whitespace_around_tags_does_not_change_cuisine_report(spark, tables):
    bookings, merchants, first = tables
    tabbed = make_tables(spark, outlets=[(1, "Alpha", "Thai,\tNoodles\n")] + OUTLETS[1:])[1]
    base = reports.cuisine_lifecycle(weekly_rollup(bookings, merchants, START, END), bookings, first, merchants, W)
    other = reports.cuisine_lifecycle(weekly_rollup(bookings, tabbed, START, END), bookings, first, tabbed, W)
    assert lifecycle_table(base, "cuisine") == lifecycle_table(other, "cuisine")


@pytest.mark.parametrize("as_type", ["date", "string"])
def test_order_date_types_give_the_same_rollup(spark, tables, as_type):
    bookings, merchants, _ = tables
    other = bookings.withColumn("date_local", F.to_date("date_local").cast(as_type))
    key = ["passenger_id", "business_name", "week_of"]
    a = sorted(tuple(r) for r in weekly_rollup(bookings, merchants, START, END).select(*key, "gmv_usd").collect())
    b = sorted(tuple(r) for r in weekly_rollup(other, merchants, START, END).select(*key, "gmv_usd").collect())
    assert a == b


def test_year_boundary_week(spark):
    bookings, merchants, _ = make_tables(spark, orders=[("y1", 1, 1, "2025-01-01", 10, "COMPLETED", 1.0, 0.0, 1.0)])
    rows = weekly_rollup(bookings, merchants, dt.date(2024, 12, 30), dt.date(2024, 12, 30)).collect()
    assert [r["week_of"] for r in rows] == [dt.date(2024, 12, 30)]


def test_empty_report_week_keeps_the_schema(spark, tables):
    bookings, merchants, first = tables
    rollup = weekly_rollup(bookings, merchants, START, END)
    df = reports.brand_lifecycle(rollup, bookings, first, merchants, dt.date(2024, 6, 3))
    assert df.count() == 0 and len(df.columns) == 20


def test_backfill_equals_single_week_runs(spark, tables):
    bookings, merchants, first = tables
    rollup = weekly_rollup(bookings, merchants, START, END)
    weeks = [dt.date(2024, 2, 26), W, dt.date(2024, 3, 11)]
    many = backfill.lifecycle_backfill(rollup, bookings, first, merchants, weeks[0], weeks[-1], BRAND)
    single = None
    for week in weeks:
        one = reports.segment_lifecycle(rollup, bookings, first, merchants, week, BRAND)
        single = one if single is None else single.unionByName(one)
    assert sorted(map(tuple, many.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
    lapsed_many = backfill.churn_backfill(rollup, weeks[0], weeks[-1], BRAND)
    lapsed_single = None
    for week in weeks:
        one = reports.brand_churn(rollup, week)
        lapsed_single = one if lapsed_single is None else lapsed_single.unionByName(one)
    assert sorted(map(tuple, lapsed_many.collect()), key=str) == sorted(map(tuple, lapsed_single.collect()), key=str)


def test_rewriting_a_week_leaves_other_weeks_and_clears_empty_ones(spark, tables):
    bookings, merchants, _ = tables
    path = store.new_run_dir(spark, "golden-store")
    full = weekly_rollup(bookings, merchants, START, dt.date(2024, 3, 11))
    store.write_weeks(full, path, [W, dt.date(2024, 3, 11)])
    before = store.read_weeks(spark, path, dt.date(2024, 3, 11), dt.date(2024, 3, 11)).count()
    store.write_weeks(weekly_rollup(bookings, merchants, START, END), path, [W])
    assert store.read_weeks(spark, path, dt.date(2024, 3, 11), dt.date(2024, 3, 11)).count() == before == 1
    store.write_weeks(full.where(F.col("week_of") != W), path, [W])
    assert store.read_weeks(spark, path, W, W).count() == 0
    assert store.read_weeks(spark, path).count() == before


def test_resumed_commits_skip_finished_weeks(spark, tables):
    bookings, merchants, _ = tables
    path = store.new_run_dir(spark, "golden-resume")
    rollup = weekly_rollup(bookings, merchants, START, END)
    weeks = [dt.date(2024, 2, 5) + dt.timedelta(days=7 * i) for i in range(5)]
    first = store.write_weeks_resumable(rollup, path, weeks, "req", max_weeks=2)
    second = store.write_weeks_resumable(rollup, path, weeks, "req")
    assert first == weeks[:2] and second == weeks[2:]
    assert store.write_weeks_resumable(rollup, path, weeks, "req") == []
    stored = store.read_committed_weeks(spark, path, ROLLUP)
    assert stored.count() == rollup.where(F.col("week_of").isin(weeks)).count()
