"""Customer operators on small made-up tables against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from weekcohort.operators.activity import rolling_active_customers
from weekcohort.operators.milestones import refreshed_milestones
from weekcohort.operators.overlap import top_brand_pairs
from weekcohort.plans import customer_jobs, jobs
from weekcohort.sources.tables import Sources

DAY = dt.date(2025, 3, 3)


def test_top_pairs_are_those_of_a_full_count(spark):
    draw = random.Random(4)
    rows = [(c, f"b{min(int(draw.expovariate(0.1)), 40):02}") for c in range(300) for _ in range(draw.randrange(1, 9))]
    rows += [(1000, f"b{b:02}") for b in range(41)] + [(None, "b00"), (5, None), *rows[:50]]
    held = {}
    for customer, brand in rows:
        if customer is not None and brand is not None:
            held.setdefault(customer, set()).add(brand)
    shared = Counter(pair for brands in held.values() for pair in combinations(sorted(brands), 2))
    members = spark.createDataFrame(rows, "passenger_id long, business_name string")
    for pairs, first_brands in ((20, 8), (20, 2), (5000, 10)):
        wanted = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:pairs]
        found = top_brand_pairs(members, pairs, first_brands).orderBy("rank").collect()
        assert [tuple(r) for r in found] == [(i, *pair, n) for i, (pair, n) in enumerate(wanted, 1)]


def test_active_customers_of_every_day(spark):
    draw = random.Random(5)
    rows = [(draw.choice([None, *range(12)]), draw.choice([None, "a", "b"]), DAY + dt.timedelta(draw.randrange(60))) for _ in range(120)]
    first, last = DAY + dt.timedelta(6), DAY + dt.timedelta(55)
    wanted = {}
    for offset in range((last - first).days + 1):
        day = first + dt.timedelta(offset)
        for brand in (None, "a", "b"):
            active = {c for c, b, d in rows if c is not None and b == brand and 0 <= (day - d).days < 7}
            if active:
                wanted[brand, day] = len(active)
    orders = spark.createDataFrame(rows, "passenger_id long, business_name string, order_date date")
    found = rolling_active_customers(orders, first, last, 7).collect()
    assert {(r.business_name, r.day): r.active_customers for r in found} == wanted and len(found) == len(wanted)


def test_a_second_refresh_changes_nothing(spark, data_dir):
    src = Sources(spark, str(data_dir / "odd"))
    once = customer_jobs.customer_milestones_refresh(spark, str(data_dir / "odd"))
    again = refreshed_milestones(once, src.bookings().unionByName(src.bookings()))
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0
    half = F.pmod(F.hash("booking_code"), F.lit(2)) == 0
    stepwise = refreshed_milestones(refreshed_milestones(src.first_bookings(), src.bookings().where(half)), src.bookings().where(~half))
    assert once.exceptAll(stepwise).count() == 0
    cohort = jobs.lc.first_order_cohort(src.bookings(), once, src.merchants(), jobs.DEFAULT.report_week, jobs.BRAND)
    assert cohort.count() > 0
