"""The weekly lifecycle reports, as DataFrame transformations over a rollup.

* ``brand_lifecycle`` / ``cuisine_lifecycle``: this week's customers of each
  segment split into first-order, active, resurrected and not-found, with
  their current-week orders, USD GMV and promotion.
* ``brand_churn`` / ``cuisine_churn``: customers seen in the eight weeks
  before W but not in W, split into yet-to-order and churned, with their
  lookback orders, GMV and promotion.
* ``platform_lifecycle``: the lifecycle mix of the whole platform.

``rollup`` is the weekly rollup (stored or computed) covering weeks W-8..W.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcohort.functions.dates import require_monday
from weekcohort.operators import lifecycle as lc
from weekcohort.operators.matrix import (
    CURRENT_LABELS,
    CURRENT_MEASURES,
    LAPSED_LABELS,
    LAPSED_MEASURES,
    label_matrix,
)
from weekcohort.operators.segments import BRAND, CUISINE, CUISINE_DISTINCT_TAGS, PLATFORM, Segment


def segment_lifecycle(
    rollup: DataFrame,
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    week: dt.date,
    segment: Segment,
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Lifecycle matrix for any segment: ``<segment>, week_of, distinct_pax_id`` and 16 label cells."""
    require_monday(week)
    cohort = lc.first_order_cohort(bookings, first_bookings, merchants, week, segment)
    labelled = lc.label_current(rollup, cohort, week, segment, active_days, lookback_weeks)
    matrix = label_matrix(labelled, [segment.column, "week_of"], CURRENT_LABELS, CURRENT_MEASURES)
    return matrix


def brand_lifecycle(rollup, bookings, first_bookings, merchants, week: dt.date, active_days: int = 28, lookback_weeks: int = 8) -> DataFrame:
    """Per brand: 20 columns ending with ``partition_date`` = W."""
    matrix = segment_lifecycle(rollup, bookings, first_bookings, merchants, week, BRAND, active_days, lookback_weeks)
    return matrix.withColumn("partition_date", F.col("week_of"))


def cuisine_lifecycle(
    rollup, bookings, first_bookings, merchants, week: dt.date, distinct_tags: bool = False, active_days: int = 28, lookback_weeks: int = 8
) -> DataFrame:
    """Per cuisine tag: 19 columns (no ``partition_date``).

    With ``distinct_tags`` a tag repeated inside one outlet's text counts once.
    """
    segment = CUISINE_DISTINCT_TAGS if distinct_tags else CUISINE
    return segment_lifecycle(rollup, bookings, first_bookings, merchants, week, segment, active_days, lookback_weeks)


def segment_churn(rollup: DataFrame, week: dt.date, segment: Segment, active_days: int = 28, lookback_weeks: int = 8) -> DataFrame:
    """Churn matrix for any segment: ``<segment>, time_period, distinct_pax_id``, 8 cells, ``partition_date``."""
    require_monday(week)
    lapsed = lc.label_lapsed(rollup, week, segment, active_days, lookback_weeks)
    matrix = label_matrix(lapsed, [segment.column], LAPSED_LABELS, LAPSED_MEASURES)
    cells = [c for c in matrix.columns if c != segment.column]
    return matrix.select(segment.column, F.lit(week).alias("time_period"), *cells, F.lit(week).alias("partition_date"))


def brand_churn(rollup: DataFrame, week: dt.date, active_days: int = 28, lookback_weeks: int = 8) -> DataFrame:
    return segment_churn(rollup, week, BRAND, active_days, lookback_weeks)


def cuisine_churn(rollup: DataFrame, week: dt.date, active_days: int = 28, lookback_weeks: int = 8) -> DataFrame:
    return segment_churn(rollup, week, CUISINE, active_days, lookback_weeks)


def week_matrix(rollup: DataFrame, firsts: DataFrame, week: dt.date, segment: Segment, active_days: int = 28, lookback_weeks: int = 8) -> DataFrame:
    """What both reports of a segment and week show, from one pass: a row for ``seen`` pairs and one for lapsed pairs.

    ``lifecycle_part`` and ``churn_part`` take the reports from it.
    """
    labelled = lc.label_week(rollup, firsts, require_monday(week), segment, active_days, lookback_weeks)
    return label_matrix(labelled, [segment.column, "seen"], CURRENT_LABELS + LAPSED_LABELS, lc.MEASURES)


def _cells(labels: list[tuple[str, str, str]], period: str) -> list[Column]:
    counts = [F.col(name) for _, name, _ in labels]
    return [*counts, *[F.col(f"{prefix}_{m}").alias(f"{prefix}_{period}_{m}") for m in lc.MEASURES for _, _, prefix in labels]]


def lifecycle_part(matrix: DataFrame, week: dt.date, segment: Segment) -> DataFrame:
    """The lifecycle report in a ``week_matrix``, with ``partition_date``."""
    cells = _cells(CURRENT_LABELS, "current")
    return matrix.where("seen").select(segment.column, F.lit(week).alias("week_of"), "distinct_pax_id", *cells, F.lit(week).alias("partition_date"))


def churn_part(matrix: DataFrame, week: dt.date, segment: Segment) -> DataFrame:
    """The churn report in a ``week_matrix``."""
    cells = _cells(LAPSED_LABELS, "past")
    return matrix.where("NOT seen").select(segment.column, F.lit(week).alias("time_period"), "distinct_pax_id", *cells, F.lit(week).alias("partition_date"))


def platform_lifecycle(
    rollup: DataFrame,
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    week: dt.date,
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """One row for the whole platform: a pair is just a customer; current sums are never weighted."""
    require_monday(week)
    cohort = lc.first_order_cohort(bookings, first_bookings, merchants, week, PLATFORM)
    labelled = lc.label_current(
        rollup, cohort, week, PLATFORM, active_days, lookback_weeks, weight_first_orders=False, known_customers_only=True
    )
    return label_matrix(labelled, ["week_of"], CURRENT_LABELS, CURRENT_MEASURES)


def lifecycle_reconciliation(lifecycle: DataFrame, segment_column: str = "business_name") -> DataFrame:
    """Per segment: label counts against the distinct customer count of the week.

    The difference is non-zero only through NULL customers (labelled but not
    counted as distinct) or ``Error`` pairs (counted but not labelled).
    """
    labelled = F.col("first_gf_order_pax") + F.col("active_pax") + F.col("ressurrected_pax") + F.col("unknown_pax")
    return lifecycle.select(
        segment_column,
        "distinct_pax_id",
        labelled.alias("labelled_pairs"),
        (labelled - F.col("distinct_pax_id")).alias("difference"),
    )


def gap_distribution(labelled: DataFrame, segment_column: str = "business_name") -> DataFrame:
    """Per segment and gap in days: how many returning pairs (active or resurrected) had that gap."""
    returning = labelled.where(F.col("pax_label").isin(lc.ACTIVE, lc.RESURRECTED))
    return (
        returning.groupBy(segment_column, F.col("gap_days").cast("int").alias("gap_days"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def threshold_sweep(
    labelled: DataFrame,
    lapsed: DataFrame,
    thresholds: list[int],
    segment_column: str = "business_name",
) -> DataFrame:
    """Lifecycle and churn pair counts per segment for each candidate activity threshold.

    Only the gap comparison depends on the threshold: first-order, not-found
    and error pairs keep their labels. The threshold list is a fixed
    parameter, so expanding each pair once per threshold grows the data by a
    constant factor, and every count is a partial-aggregated sum.
    """
    t = F.explode(F.array(*[F.lit(x) for x in thresholds])).alias("active_days")
    current = labelled.select(segment_column, "pax_label", "gap_days", t)
    gap_based = F.col("pax_label").isin(lc.ACTIVE, lc.RESURRECTED)
    is_active = gap_based & (F.col("gap_days") <= F.col("active_days"))
    is_resurrected = gap_based & (F.col("gap_days") > F.col("active_days"))

    def flag(cond: Column) -> Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")

    zero = F.lit(0).cast("long")
    current_counts = current.select(
        "active_days",
        segment_column,
        flag(F.col("pax_label") == lc.FIRST_ORDER).alias("first_gf_order_pax"),
        flag(is_active).alias("active_pax"),
        flag(is_resurrected).alias("ressurrected_pax"),
        flag(F.col("pax_label") == lc.NOT_FOUND).alias("unknown_pax"),
        zero.alias("yet_to_order_within_t"),
        zero.alias("churn_pax"),
    )
    gone = lapsed.select(segment_column, "pax_label", "gap_days", t)
    lapse_gap = F.col("pax_label") != lc.ERROR
    lapsed_counts = gone.select(
        "active_days",
        segment_column,
        zero.alias("first_gf_order_pax"),
        zero.alias("active_pax"),
        zero.alias("ressurrected_pax"),
        zero.alias("unknown_pax"),
        flag(lapse_gap & (F.col("gap_days") <= F.col("active_days"))).alias("yet_to_order_within_t"),
        flag(lapse_gap & (F.col("gap_days") > F.col("active_days"))).alias("churn_pax"),
    )
    counts = ["first_gf_order_pax", "active_pax", "ressurrected_pax", "unknown_pax", "yet_to_order_within_t", "churn_pax"]
    return (
        current_counts.unionByName(lapsed_counts)
        .groupBy("active_days", segment_column)
        .agg(*[F.sum(c).alias(c) for c in counts])
        .select(F.col("active_days").cast("int").alias("active_days"), segment_column, *counts)
    )
