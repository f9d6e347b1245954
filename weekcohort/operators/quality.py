"""Data-quality reports on the inputs of the weekly reports.

Each report is a grouped aggregate or a join of aggregates, so it scales
with the tables and never gathers a group's rows in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.sources.ingest import EARLIEST_DATE
from weekcohort.sources.tables import broadcast_if_small

VALID_STATES = ["COMPLETED", "CANCELLED", "FAILED", "UNALLOCATED"]


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def late_rows_by_week(bookings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per order week: rows, rows that arrived after the week closed, and the longest delay in hours.

    A week closes at the following Monday 00:00 local time of the row's city.
    ``cities`` is a small dimension; it is broadcast once a count confirms that.
    """
    dated = bookings.where(
        F.col("date_local").isNotNull()
        & (F.col("date_local") >= F.lit(f"{EARLIEST_DATE.isoformat()} 00:00:00").cast("timestamp_ntz"))
    )
    offsets = broadcast_if_small(cities.select("city_id", "utc_offset_minutes"))
    rows = dated.join(offsets, on="city_id", how="left")
    week = dates.week_start(dates.order_date(rows))
    close_local = F.date_add(week, 7).cast("timestamp_ntz")
    closes_at = dates.local_to_instant(close_local, F.col("utc_offset_minutes"))
    ordered_at = dates.local_to_instant(F.col("date_local"), F.col("utc_offset_minutes"))
    return (
        rows.select(
            week.alias("week_of"),
            (F.col("ingested_at") > closes_at).alias("late"),
            dates.hours_between(ordered_at, F.col("ingested_at")).alias("delay_hours"),
        )
        .groupBy("week_of")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _count_if(F.col("late")).alias("late_rows"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def booking_quality_by_week(bookings: DataFrame, merchants: DataFrame, cities: DataFrame) -> DataFrame:
    """Per order week (NULL for rows without a date): counts of each defect that affects the reports."""
    known = merchants.select("merchant_id", F.lit(True).alias("known_merchant")).distinct()
    names = broadcast_if_small(cities.select("city_id", F.col("city_name").alias("canonical_name")))
    rows = bookings.join(known, on="merchant_id", how="left").join(names, on="city_id", how="left")
    week = dates.week_start(dates.order_date(rows))
    mismatch = F.col("city_name").isNull() | F.col("canonical_name").isNull() | (F.col("city_name") != F.col("canonical_name"))
    return rows.groupBy(week.alias("week_of")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("passenger_id").isNull()).alias("null_passenger"),
        _count_if(F.col("merchant_id").isNull()).alias("null_merchant"),
        _count_if(F.col("merchant_id").isNotNull() & F.col("known_merchant").isNull()).alias("unknown_merchant"),
        _count_if(~F.coalesce(F.col("booking_state_simple").isin(VALID_STATES), F.lit(False))).alias("odd_state"),
        _count_if(F.col("gross_merchandise_value").isNull() | F.col("fx_one_usd").isNull()).alias("null_amount"),
        _count_if(mismatch).alias("city_name_mismatch"),
    )


MEDIAN_ACCURACY = 1_000


def _rated_days(bookings: DataFrame, place: str) -> DataFrame:
    return bookings.where(F.col("fx_one_usd").isNotNull() & F.col("date_local").isNotNull()).select(
        place, dates.order_date(bookings).alias("order_date"), "fx_one_usd"
    )


def _middle_rates(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Rates at the two middle positions of each group from per-rate counts.

    ``hist`` holds ``keys, fx_one_usd, n`` plus ``below`` (rows of the group
    ranked before every rate in ``hist``) and ``total`` (rows of the group).
    A row with a NULL rate counts ``n`` rows ranked first but names no rate.
    Middle positions (1-based): lo = floor((total + 1) / 2), hi = floor(total / 2) + 1.
    A rate is NULL when its position is not covered by ``hist``.
    """
    running = Window.partitionBy(*keys).orderBy(F.col("fx_one_usd").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = hist.select("*", (F.col("below") + F.sum("n").over(running)).alias("upto")).withColumn(
        "before", F.col("upto") - F.col("n")
    )
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1

    def rate_at(position):
        return F.max(F.when((F.col("before") < position) & (F.col("upto") >= position), F.col("fx_one_usd")))

    return ranked.groupBy(*keys).agg(rate_at(lo).alias("lo_rate"), rate_at(hi).alias("hi_rate"))


def fx_medians(
    bookings: DataFrame, accuracy: int = MEDIAN_ACCURACY, margin: float | None = None, place: str = "city_id"
) -> DataFrame:
    """Exact median exchange rate per city (or other column ``place``) and order date.

    A city-day can hold a large share of all rows with nearly as many distinct
    rates, so no group is ranked whole in one task. A mergeable quantile
    summary (combined map-side) brackets the middle ranks with the band
    ``[q(0.5 - margin), q(0.5 + margin)]``; only rows inside the band are
    counted per rate and ranked, offset by the rows below it. The summary's
    rank error is at most ``1 / accuracy`` of the group, so the default margin
    of twice that covers the middle; a group whose middle positions still fall
    outside its band is answered exactly from its full per-rate counts.
    """
    keys = [place, "order_date"]
    rated = _rated_days(bookings, place)
    d = 2.0 / accuracy if margin is None else margin
    bounds = rated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.percentile_approx("fx_one_usd", [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy).alias("q"),
    ).select(*keys, "total", F.col("q")[0].alias("band_low"), F.col("q")[1].alias("band_high"))
    placed = rated.join(bounds, on=keys, how="inner").where(F.col("fx_one_usd") <= F.col("band_high"))
    # Rows below the band collapse into one slot with a NULL rate, which sorts first.
    slot = F.when(F.col("fx_one_usd") >= F.col("band_low"), F.col("fx_one_usd"))
    band = (
        placed.groupBy(*keys, slot.alias("fx_one_usd"), "total")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("below", F.lit(0).cast("long"))
    )
    middle = _middle_rates(band, keys)
    resolved = middle.where(F.col("lo_rate").isNotNull() & F.col("hi_rate").isNotNull())
    unresolved = bounds.select(*keys, "total").join(resolved.select(*keys), on=keys, how="left_anti")
    full = (
        rated.join(unresolved.select(*keys), on=keys, how="left_semi")
        .groupBy(*keys, "fx_one_usd")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(unresolved, on=keys, how="inner")
        .withColumn("below", F.lit(0).cast("long"))
    )
    answered = resolved.unionByName(_middle_rates(full, keys))
    return answered.select(*keys, ((F.col("lo_rate") + F.col("hi_rate")) / 2).alias("median_fx"))


def fx_rate_anomalies(bookings: DataFrame, low: float = 0.95, high: float = 1.05) -> DataFrame:
    """Rows whose rate is more than 5% away from the median rate of their city and day."""
    rated = bookings.where(F.col("fx_one_usd").isNotNull() & F.col("date_local").isNotNull()).select(
        "booking_code", "city_id", dates.order_date(bookings).alias("order_date"), "fx_one_usd"
    )
    joined = rated.join(fx_medians(bookings), on=["city_id", "order_date"], how="inner")
    ratio = F.col("fx_one_usd") / F.col("median_fx")
    return joined.where((ratio > high) | (ratio < low)).select("booking_code", "city_id", "order_date", "fx_one_usd", "median_fx")


def first_bookings_audit(bookings: DataFrame, first_bookings: DataFrame) -> DataFrame:
    """Problems of the first-booking milestone table, one row per customer and issue.

    Issues: ``repeated_row`` (more than one row for the customer),
    ``missing_code``, ``code_not_found`` (no booking has the code),
    ``other_customer`` (the code exists, but not for this customer) and
    ``not_completed`` (the customer's booking with that code never has state ``COMPLETED``).
    """
    per_customer = first_bookings.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("rows_in_table"))
    entries = first_bookings.select("passenger_id", "first_booking_code").distinct()
    coded = bookings.where(F.col("booking_code").isNotNull()).withColumnRenamed("booking_code", "first_booking_code")
    codes = coded.groupBy("first_booking_code").agg(F.lit(True).alias("code_exists"))
    own = (
        coded.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id", "first_booking_code")
        .agg(F.max((F.col("booking_state_simple") == F.lit("COMPLETED")).cast("int")).alias("completed"))
        .withColumn("own_booking", F.lit(True))
    )
    e = entries.join(codes, on="first_booking_code", how="left").join(own, on=["passenger_id", "first_booking_code"], how="left")
    code = F.col("first_booking_code")
    issues = F.array_compact(
        F.array(
            F.when(code.isNull(), F.lit("missing_code")),
            F.when(code.isNotNull() & F.col("code_exists").isNull(), F.lit("code_not_found")),
            F.when(F.col("code_exists") & F.col("own_booking").isNull(), F.lit("other_customer")),
            F.when(F.col("own_booking") & (F.coalesce(F.col("completed"), F.lit(0)) == 0), F.lit("not_completed")),
        )
    )
    per_entry = e.select("passenger_id", F.explode(issues).alias("issue"))
    repeated = per_customer.where(F.col("rows_in_table") > 1).select("passenger_id", F.lit("repeated_row").alias("issue"))
    return (
        per_entry.unionByName(repeated)
        .distinct()
        .join(per_customer, on="passenger_id", how="inner")
        .select("passenger_id", "issue", F.col("rows_in_table").cast("long"))
    )


def unknown_merchant_bookings(bookings: DataFrame, merchants: DataFrame, merchant_updates: DataFrame) -> DataFrame:
    """Outlets named by bookings but absent from the outlet snapshot, with their volume and feed status."""
    unknown = bookings.where(F.col("merchant_id").isNotNull()).join(
        merchants.select("merchant_id"), on="merchant_id", how="left_anti"
    )
    inserted = merchant_updates.where(F.col("op") == F.lit("insert")).select("merchant_id").distinct().withColumn("in_feed", F.lit(True))
    day = dates.order_date(unknown)
    stats = unknown.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("booking_state_simple") == F.lit("COMPLETED")).alias("completed_rows"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
    return stats.join(inserted, on="merchant_id", how="left").select(
        "merchant_id", "rows", "completed_rows", "first_date", "last_date", F.coalesce("in_feed", F.lit(False)).alias("in_feed")
    )


def city_weekly_kpis(bookings: DataFrame, first: dt.date, last: dt.date, state: str = "COMPLETED") -> DataFrame:
    """Per city and week, straight from bookings: completed orders, customers, USD GMV and promotion."""
    from weekcohort.operators.rollup import usd

    rows = bookings.where(dates.dated_between(bookings, first, last) & (F.col("booking_state_simple") == F.lit(state)))
    return rows.groupBy("city_id", dates.week_start(dates.order_date(rows)).alias("week_of")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("passenger_id").alias("customers"),
        F.sum(usd("gross_merchandise_value")).alias("gmv_usd"),
        F.sum(usd("promo_expense")).alias("promo_expense_usd"),
    )
