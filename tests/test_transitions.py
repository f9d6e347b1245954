"""Label transitions against a brute-force pairing of each week with the week before."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from weekcohort.operators.segments import BRAND
from weekcohort.plans.backfill import label_transitions

MONDAY = dt.date(2025, 6, 2)


def week(n: int) -> dt.date:
    return MONDAY + dt.timedelta(days=7 * n)


# Pairs with gaps, a pair that leaves and returns, a pair seen once, and NULL keys.
HISTORY = [
    ("p1", "A", 0, "Active Pax"), ("p1", "A", 1, "Active Pax"), ("p1", "A", 3, "Resurrected Pax"),
    ("p1", "B", 1, "First Order Pax"), ("p1", "B", 2, "Yet to Order Pax"), ("p1", "B", 3, "Active Pax"),
    ("p2", "A", 2, "Not Found"),
    ("p3", "A", 0, "Yet to Order Pax"), ("p3", "A", 4, "Churn Pax"),
    (None, "A", 1, "Active Pax"), ("p4", None, 1, "Active Pax"),
]


def brute_force(rows, first: dt.date, last: dt.date) -> Counter:
    labels = {(p, b, week(w)): lab for p, b, w, lab in rows if p is not None and b is not None}
    pairs = {(p, b) for p, b, _ in labels}
    moves = Counter()
    for p, b in pairs:
        day = first
        while day <= last:
            before = labels.get((p, b, day - dt.timedelta(days=7)), "None")
            after = labels.get((p, b, day), "None")
            if (before, after) != ("None", "None"):
                moves[(b, day, before, after)] += 1
            day += dt.timedelta(days=7)
    return moves


def test_transitions_match_brute_force(spark):
    history = spark.createDataFrame(
        [(p, b, week(w), lab) for p, b, w, lab in HISTORY],
        "passenger_id string, business_name string, week_of date, pax_label string",
    )
    first, last = week(1), week(4)
    got = Counter(
        {(r.business_name, r.week_of, r.from_label, r.to_label): r.pairs for r in label_transitions(history, first, last, BRAND).collect()}
    )
    assert got == brute_force(HISTORY, first, last)
