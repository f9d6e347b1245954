"""Spread labelled pairs into one wide row per segment.

For each label: the pair count and, for each measure, the sum over that
label's pairs. Pairs of other labels add 0, so a cell is NULL only when every
pair of the segment has that label and a NULL measure (a hand-written pivot:
``pivot`` would give NULL for an absent label instead of 0).

The input holds one row per customer within each group, so the distinct
customer count is the count of non-NULL customer ids; this avoids the extra
shuffle of a distinct aggregate. The whole matrix is one hash aggregate with
partial aggregation, so a segment holding a large share of the pairs is
combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcohort.operators import lifecycle as lc

# (label text, pair-count column, measure prefix)
CURRENT_LABELS = [
    (lc.FIRST_ORDER, "first_gf_order_pax", "first_gf_order"),
    (lc.ACTIVE, "active_pax", "active"),
    (lc.RESURRECTED, "ressurrected_pax", "ressurrected"),
    (lc.NOT_FOUND, "unknown_pax", "unknown"),
]
CURRENT_MEASURES = ["current_no_of_orders", "current_gmv_usd", "current_promo_expense_usd"]

LAPSED_LABELS = [
    (lc.YET_TO_ORDER, "yet_to_order_within_28", "yet_to_order"),
    (lc.CHURNED, "churn_pax", "churn_pax"),
]
LAPSED_MEASURES = ["past_no_of_orders", "past_gmv_usd", "past_promo_expense_usd"]


def label_matrix(
    labelled: DataFrame,
    keys: Sequence[str],
    labels: Sequence[tuple[str, str, str]],
    measures: Sequence[str],
    customer: str = "passenger_id",
) -> DataFrame:
    """``keys..., distinct_pax_id``, then the label counts, then each measure for each label."""
    is_label = {text: F.col("pax_label") == F.lit(text) for text, _, _ in labels}
    counts = [F.sum(F.when(is_label[text], F.lit(1)).otherwise(F.lit(0))).cast("long").alias(name) for text, name, _ in labels]
    sums = []
    for measure in measures:
        zero = F.lit(0) if dict(labelled.dtypes)[measure] in ("bigint", "int") else F.lit(0.0)
        for text, _, prefix in labels:
            sums.append(F.sum(F.when(is_label[text], F.col(measure)).otherwise(zero)).alias(f"{prefix}_{measure}"))
    return labelled.groupBy(*keys).agg(F.count(customer).alias("distinct_pax_id"), *counts, *sums)
