"""Reports for a range of report weeks in one job.

Running the single-week report once per week would scan the rollup nine
times per week. Here every week is labelled in one pass:

* Lifecycle: the rollup is aggregated to one row per pair and week; a window
  over each pair ordered by week with a range frame of the eight previous
  weeks gives, for every week, whether the pair had lookback rows and its
  latest lookback date. Window partitions hold at most one row per week of
  the history, so a hot customer or brand cannot overload a task.
* Churn: a pair's latest active week decides its label until it orders again,
  so a window over the same rows finds the silent weeks after each active one
  (at most the lookback length), and only those get rows. Sums over the
  lookback come from a range frame on the same partitioning.

Pairs with a NULL customer or segment never match a lookback or cohort row
in the single-week reports, so the same is enforced here explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators import lifecycle as lc
from weekcohort.operators.matrix import CURRENT_LABELS, CURRENT_MEASURES, LAPSED_LABELS, LAPSED_MEASURES, label_matrix
from weekcohort.operators.segments import Segment

_EPOCH_MONDAY = dt.date(1970, 1, 5)


def _week_number(week: Column) -> Column:
    """Weeks since a fixed Monday; consecutive Mondays differ by one."""
    return F.floor(F.datediff(week, F.lit(_EPOCH_MONDAY)) / 7).cast("long")


def _report_weeks(first: dt.date, last: dt.date) -> list[dt.date]:
    weeks = dates.mondays(dates.require_monday(first), dates.require_monday(last))
    return weeks


def pair_weeks(rollup: DataFrame, segment: Segment) -> DataFrame:
    """One row per pair and week: the week's sums and latest order date."""
    return (
        segment.expand(rollup)
        .groupBy(*segment.keys, "week_of")
        .agg(
            *[F.sum(m).alias(m) for m in lc.MEASURES],
            F.max("max_date_local").alias("max_date_local"),
        )
    )


def _keys_known(segment: Segment) -> Column:
    cond = F.lit(True)
    for key in segment.keys:
        cond = cond & F.col(key).isNotNull()
    return cond


def label_current_weeks(
    rollup: DataFrame,
    cohort: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    segment: Segment,
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """``label_current`` for every report week in ``[first_week, last_week]`` at once.

    Returns ``keys, week_of, pax_label, current_*`` and ``gap_days``.
    """
    keys = segment.keys
    weeks = pair_weeks(rollup, segment).withColumn("week_no", _week_number(F.col("week_of")))
    frame = Window.partitionBy(*keys).orderBy("week_no").rangeBetween(-lookback_weeks, -1)
    known = _keys_known(segment)
    with_past = weeks.select(
        "*",
        F.max("max_date_local").over(frame).alias("past_max_date_local"),
        (F.count(F.lit(1)).over(frame) > 0).alias("found"),
    ).where(dates.weeks_between("week_of", first_week, last_week))
    k = lc.cohort_counts(cohort, segment, by_week=True)
    joined = with_past.join(k, on=[*keys, "week_of"], how="left")
    found = F.col("found") & known
    past_max = F.when(known, F.col("past_max_date_local"))
    gap = dates.days_between(past_max, F.col("week_of"))
    first = F.col("k").isNotNull()
    weight = F.when(first, F.col("k") * F.col("k")).otherwise(F.lit(1))
    return joined.select(
        *keys,
        "week_of",
        lc.current_label(gap, first, found, active_days).alias("pax_label"),
        *[(F.col(m) * weight).alias(f"current_{m}") for m in lc.MEASURES],
        gap.alias("gap_days"),
    )


def label_lapsed_weeks(
    rollup: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    segment: Segment,
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """``label_lapsed`` for every report week in ``[first_week, last_week]`` at once.

    Returns ``keys, week_of, pax_label, past_*`` and ``gap_days``.
    """
    keys = segment.keys
    pair = Window.partitionBy(*keys)
    weeks = pair_weeks(rollup, segment).withColumn("week_no", _week_number(F.col("week_of")))
    weeks = weeks.withColumn("next_no", F.lead("week_no").over(pair.orderBy("week_no")))
    # A pair with a NULL key is never found present, so it is also silent in its next active week.
    silent_to = F.least(
        F.col("next_no") - F.when(_keys_known(segment), 1).otherwise(0),
        F.col("week_no") + lookback_weeks,
        _week_number(F.lit(last_week)),
    )
    silent_from = F.greatest(F.col("week_no") + 1, _week_number(F.lit(first_week)))
    silent = F.when(silent_from <= silent_to, F.sequence(silent_from, silent_to)).otherwise(F.array().cast("array<bigint>"))
    active = F.col("report_no") == F.col("week_no")
    rows = weeks.withColumn("report_no", F.explode(F.concat(F.array("week_no"), silent)))
    lookback = pair.orderBy("report_no").rangeBetween(-lookback_weeks, -1)
    lapsed = rows.select(
        *keys,
        F.date_add("week_of", ((F.col("report_no") - F.col("week_no")) * 7).cast("int")).alias("report_week"),
        *[F.sum(F.when(active, F.col(m))).over(lookback).alias(f"past_{m}") for m in lc.MEASURES],
        "max_date_local",
        active.alias("active"),
    ).where(~F.col("active"))
    gap = dates.days_between(F.col("max_date_local"), F.col("report_week"))
    return lapsed.select(
        *keys,
        F.col("report_week").alias("week_of"),
        lc.lapsed_label(gap, active_days).alias("pax_label"),
        *[f"past_{m}" for m in lc.MEASURES],
        gap.alias("gap_days"),
    )


def lifecycle_backfill(
    rollup: DataFrame,
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    segment: Segment,
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Lifecycle matrices for every report week: one row per segment and week."""
    _report_weeks(first_week, last_week)
    cohort = lc.first_order_cohort(bookings, first_bookings, merchants, first_week, segment, last_week)
    labelled = label_current_weeks(rollup, cohort, first_week, last_week, segment, active_days, lookback_weeks)
    return label_matrix(labelled, [segment.column, "week_of"], CURRENT_LABELS, CURRENT_MEASURES)


def churn_backfill(
    rollup: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    segment: Segment,
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Churn matrices for every report week: one row per segment and week."""
    _report_weeks(first_week, last_week)
    lapsed = label_lapsed_weeks(rollup, first_week, last_week, segment, active_days, lookback_weeks)
    matrix = label_matrix(lapsed, [segment.column, "week_of"], LAPSED_LABELS, LAPSED_MEASURES)
    cells = [c for c in matrix.columns if c not in (segment.column, "week_of")]
    return matrix.select(segment.column, F.col("week_of").alias("time_period"), *cells, F.col("week_of").alias("partition_date"))


def label_history(
    rollup: DataFrame,
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    first_week: dt.date,
    last_week: dt.date,
    segment: Segment,
    active_days: int = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Every pair's label in every report week: current labels and lapsed labels together."""
    cohort = lc.first_order_cohort(bookings, first_bookings, merchants, first_week, segment, last_week)
    current = label_current_weeks(rollup, cohort, first_week, last_week, segment, active_days, lookback_weeks)
    lapsed = label_lapsed_weeks(rollup, first_week, last_week, segment, active_days, lookback_weeks)
    cols = [*segment.keys, "week_of", "pax_label"]
    return current.select(*cols).unionByName(lapsed.select(*cols))


def label_transitions(history: DataFrame, first_week: dt.date, last_week: dt.date, segment: Segment) -> DataFrame:
    """Per segment and week: pairs moving from last week's label to this week's (``'None'`` when absent).

    Rows with a NULL key are left out, so each pair has at most one label per
    week. One window over each pair's weeks (a single shuffle on the pair,
    at most one row per week in a window partition) finds both moves of a
    row: into its week from the previous week's label, and out of it into
    ``'None'`` when the pair has no label the week after.
    """
    keys = segment.keys
    known = history.where(_keys_known(segment))
    pair = Window.partitionBy(*keys).orderBy("week_of")
    rows = known.select(
        segment.column,
        "week_of",
        "pax_label",
        F.lag("week_of").over(pair).alias("prev_week"),
        F.lag("pax_label").over(pair).alias("prev_label"),
        F.lead("week_of").over(pair).alias("next_week"),
    )
    none = F.lit("None")
    into = F.struct(
        F.col("week_of").alias("week_of"),
        F.when(F.col("prev_week") == F.date_sub("week_of", 7), F.col("prev_label")).otherwise(none).alias("from_label"),
        F.col("pax_label").alias("to_label"),
    )
    leaves = F.coalesce(F.col("next_week") != F.date_add("week_of", 7), F.lit(True))
    out = F.when(
        leaves,
        F.struct(F.date_add("week_of", 7).alias("week_of"), F.col("pax_label").alias("from_label"), none.alias("to_label")),
    )
    moves = rows.select(segment.column, F.inline(F.filter(F.array(into, out), lambda m: m.isNotNull())))
    return (
        moves.where(dates.weeks_between("week_of", first_week, last_week))
        .select(
            segment.column,
            "week_of",
            F.coalesce("from_label", none).alias("from_label"),
            F.coalesce("to_label", none).alias("to_label"),
        )
        .groupBy(segment.column, "week_of", "from_label", "to_label")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
