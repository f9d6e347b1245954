"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

import pytest

from weekcohort.operators.rollup import weekly_rollup
from weekcohort.plans import jobs
from weekcohort.sources import store
from weekcohort.sources.tables import Sources, broadcast_if_small


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return str(data_dir / "sf0.01")


def test_rollup_filters_and_columns_reach_the_scan(spark, root):
    src = Sources(spark, root)
    text = plan_text(weekly_rollup(src.bookings(), src.merchants(), dt.date(2025, 3, 3), dt.date(2025, 10, 20)))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "bookings" in line][0]
    assert "GreaterThanOrEqual(date_local" in scan and "LessThan(date_local" in scan
    assert "EqualTo(city_id,10)" in scan and "EqualTo(booking_state_simple,COMPLETED)" in scan
    assert "ingested_at" not in scan and "booking_code" not in scan


def test_report_week_scan_reads_only_that_week(spark, root):
    text = plan_text(jobs.label_by_brand(spark, root))
    ranges = [line for line in text.splitlines() if "FileScan parquet" in line and "bookings" in line]
    assert any("GreaterThanOrEqual(date_local,2025-06-02" in line for line in ranges)
    assert any("GreaterThanOrEqual(date_local,2025-04-07" in line for line in ranges)


def test_lapsed_pairs_use_an_anti_join(spark, root):
    assert "LeftAnti" in plan_text(jobs.lapsed_by_brand(spark, root))


def test_stored_rollup_reads_only_requested_partitions(spark, root):
    src = Sources(spark, root)
    path = store.new_run_dir(spark, "plan-check")
    store.write_weeks(weekly_rollup(src.bookings(), src.merchants(), dt.date(2025, 3, 3), dt.date(2025, 6, 30)), path,
                      [dt.date(2025, 3, 3) + dt.timedelta(days=7 * i) for i in range(18)])
    df = store.read_weeks(spark, path, dt.date(2025, 5, 5), dt.date(2025, 5, 26))
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(partition_date" in scan
    assert "(partition_date#" in scan and ">= 2025-05-05" in scan and "<= 2025-05-26" in scan


STAYS_IN_JVM = [
    "weekly_rollup_point_in_time", "brand_lifecycle_backfill", "brand_churn_backfill", "customer_label_history",
    "label_transitions_by_brand", "cuisine_lifecycle", "platform_lifecycle", "label_threshold_sweep",
    "fx_rate_anomalies", "first_bookings_audit", "merchant_versions", "new_customer_retention",
    "first_order_reorder_by_brand", "top_brands_by_new_customers", "approx_customers_by_brand_week",
]


@pytest.mark.parametrize("name", STAYS_IN_JVM)
def test_no_python_evaluation_or_cartesian_product(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in text, operator


def test_broadcast_only_after_the_size_check(spark, root):
    src = Sources(spark, root)
    cities = src.cities().select("city_id", "utc_offset_minutes")
    bookings = src.bookings().select("city_id", "booking_code")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = bookings.join(broadcast_if_small(cities), on="city_id", how="left")
        too_large = bookings.join(broadcast_if_small(cities, max_rows=3), on="city_id", how="left")
        assert "BroadcastHashJoin" in plan_text(small)
        assert "BroadcastHashJoin" not in plan_text(too_large)
        assert small.count() == too_large.count() == bookings.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["top_brands_by_new_customers", "top_cuisines_by_gmv"])
def test_top_lists_limit_each_partition_before_the_shuffle(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    assert text.count("WindowGroupLimit") >= 2
