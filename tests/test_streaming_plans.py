"""Batches of the streaming jobs keep their load off Spark's driver."""

from __future__ import annotations

import datetime as dt

import pytest

from weekcohort.sources.schemas import BOOKINGS
from weekcohort.sources.tables import Sources
from weekcohort.streaming import jobs as streaming

FIRST, LAST = dt.date(2025, 3, 3), dt.date(2025, 10, 20)


@pytest.mark.parametrize("job", ["weekly_rollup", "brand_week_customers", "first_order_feed"])
def test_outlets_are_not_broadcast_for_each_batch(spark, data_dir, tmp_path, monkeypatch, job):
    src, plans = Sources(spark, str(data_dir / "sf0.01")), []
    src.bookings().limit(500).write.parquet(f"{tmp_path}/arrived")
    monkeypatch.setattr(streaming.sinks, "write_batch", lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    stream = spark.readStream.schema(BOOKINGS).parquet(f"{tmp_path}/arrived")
    places, now = (f"{tmp_path}/out", f"{tmp_path}/checkpoint"), {"availableNow": True}
    if job == "weekly_rollup":
        query = streaming.start_weekly_rollup(stream, src.merchants(), src.cities(), *places, FIRST, LAST, trigger=now)
    elif job == "brand_week_customers":
        query = streaming.start_brand_week_customers(stream, src.merchants(), *places, FIRST, LAST, trigger=now)
    else:
        query = streaming.start_first_order_feed(stream, src.first_bookings(), src.merchants(), *places, trigger=now)
    query.awaitTermination()
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line and "merchant_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
