"""The outlet dimension over time: snapshot plus change feed, versions, tags and name variants.

``merchant_updates`` carries full new values for each change (``insert``,
``update``) or a ``delete``; a ``change_id`` may be delivered twice and rows
arrive out of order. Changes of one outlet are ordered by
``(changed_at, change_id)``. Because every insert or update carries the
complete new state, an outlet's state after a set of changes is simply its
latest change, so merging needs one aggregate per outlet rather than a
sequential replay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.functions import dates
from weekcohort.functions.tags import explode_tags, strip_whitespace
from weekcohort.sources.schemas import MERCHANT_UPDATES
from weekcohort.sources.tables import broadcast_if_small

ATTRIBUTES = ["business_name", "outlet_name", "primary_cuisine_names", "city_id"]
DIMENSION = ["merchant_id", *ATTRIBUTES, "last_change_id"]


def distinct_changes(merchant_updates: DataFrame) -> DataFrame:
    """Each change once (rows equal in ``change_id`` are copies)."""
    return merchant_updates.dropDuplicates(["change_id"])


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per outlet, its last change by ``(changed_at, change_id)``, as a max over a struct (a partial aggregate)."""
    last = F.max(F.struct("changed_at", "change_id", "op", *ATTRIBUTES)).alias("last")
    return changes.groupBy("merchant_id").agg(last).select(
        "merchant_id", *[F.col(f"last.{c}").alias(c) for c in ["changed_at", "change_id", "op", *ATTRIBUTES]]
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The dimension after applying ``changes`` to ``snapshot``.

    Untouched outlets keep their snapshot values with ``last_change_id`` NULL;
    an outlet whose last change is a delete disappears; otherwise the last
    change's values win, creating the outlet when it was not in the snapshot.
    """
    last = latest_changes(changes).select(
        "merchant_id", "op", F.col("change_id").alias("last_change_id"), *[F.col(c).alias(f"new_{c}") for c in ATTRIBUTES]
    )
    base = snapshot.select("merchant_id", *ATTRIBUTES, F.lit(True).alias("in_snapshot"))
    merged = base.join(last, on="merchant_id", how="full_outer")
    changed = F.col("op").isNotNull()
    return merged.where(F.coalesce(F.col("op"), F.lit("")) != F.lit("delete")).select(
        "merchant_id",
        *[F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in ATTRIBUTES],
        "last_change_id",
    )


STATE = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        *[MERCHANT_UPDATES[name] for name in ATTRIBUTES],
    ]
)


def snapshot_state(merchants: DataFrame) -> DataFrame:
    """Outlets of the snapshot as state to which changes are added: every change is later than these."""
    unchanged = [F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id"), F.lit("snapshot").alias("op")]
    return merchants.select("merchant_id", *unchanged, *ATTRIBUTES)


def changed_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """``state`` after ``changes`` in any order. Deleted outlets stay as marks, so a late, older change can't bring them back."""
    return latest_changes(state.unionByName(changes.select(*state.columns)))


def standing_outlets(state: DataFrame) -> DataFrame:
    """The outlets that are not deleted, with the last change applied to each."""
    return state.where(F.col("op") != F.lit("delete")).select("merchant_id", *ATTRIBUTES, F.col("change_id").alias("last_change_id"))


def snapshot_as_of(merchants: DataFrame, merchant_updates: DataFrame, moment: str | None = None) -> DataFrame:
    """The outlet dimension as of a UTC moment (all changes when ``moment`` is None)."""
    changes = distinct_changes(merchant_updates)
    if moment is not None:
        changes = changes.where(F.col("changed_at") <= dates.instant(moment))
    return apply_changes(merchants, changes)


def versions(merchants: DataFrame, merchant_updates: DataFrame) -> DataFrame:
    """Outlet history with validity intervals.

    Version 0 is the snapshot row (valid since ever); each insert or update
    adds the next version from its ``changed_at``; a delete adds none. A
    version is valid until the outlet's next change of any kind. Outlets not
    in the snapshot start at their first insert with version 1.
    """
    base = merchants.select(
        "merchant_id",
        *ATTRIBUTES,
        F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit("snapshot").alias("op"),
        F.lit(0).alias("seq"),
    )
    changes = distinct_changes(merchant_updates).select(
        "merchant_id", *ATTRIBUTES, "change_id", "changed_at", "op", F.lit(1).alias("seq")
    )
    events = base.unionByName(changes)
    in_order = Window.partitionBy("merchant_id").orderBy("seq", "changed_at", "change_id")
    history = events.select(
        "*",
        F.lead("changed_at").over(in_order).alias("valid_to"),
        F.max(F.when(F.col("op") == F.lit("snapshot"), F.lit(1)).otherwise(F.lit(0))).over(Window.partitionBy("merchant_id")).alias("has_snapshot"),
        F.min(F.when(F.col("op") == F.lit("insert"), F.struct("changed_at", "change_id")))
        .over(Window.partitionBy("merchant_id"))
        .alias("first_insert"),
    )
    starts = (F.col("has_snapshot") == 1) | (
        F.col("first_insert").isNotNull() & (F.struct("changed_at", "change_id") >= F.col("first_insert"))
    )
    kept = history.where((F.col("op") != F.lit("delete")) & starts)
    numbered = Window.partitionBy("merchant_id").orderBy("seq", "changed_at", "change_id")
    first_no = F.when(F.col("has_snapshot") == 1, F.lit(0)).otherwise(F.lit(1))
    return kept.select(
        "merchant_id",
        (F.row_number().over(numbered) - 1 + first_no).cast("int").alias("version_no"),
        *ATTRIBUTES,
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    ).select("merchant_id", "version_no", "business_name", "outlet_name", "primary_cuisine_names", "city_id", "change_id", "valid_from", "valid_to")


def attach_versions(bookings: DataFrame, merchant_versions: DataFrame, cities: DataFrame) -> DataFrame:
    """Give each booking the brand and cuisine text its outlet had at the order's instant.

    The order's instant is ``date_local`` read in its city's offset. This is
    an equi-join on ``merchant_id`` with the validity interval as a join
    condition; versions per outlet are few, so each booking meets a handful
    of candidate versions, and a hot outlet's partition is split by adaptive
    skew handling rather than gathered in one task.
    """
    offsets = broadcast_if_small(cities.select("city_id", "utc_offset_minutes"))
    placed = bookings.join(offsets, on="city_id", how="left").withColumn(
        "order_instant", dates.local_to_instant(F.col("date_local"), F.col("utc_offset_minutes"))
    )
    v = merchant_versions.select(
        F.col("merchant_id").alias("v_merchant_id"), "valid_from", "valid_to", "business_name", "primary_cuisine_names"
    )
    t = F.col("order_instant")
    cond = (
        (F.col("merchant_id") == F.col("v_merchant_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= t))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    )
    return placed.join(v, cond, "left").drop("v_merchant_id", "valid_from", "valid_to", "utc_offset_minutes", "order_instant")


def brand_changes(merchants: DataFrame, current: DataFrame) -> DataFrame:
    """Outlets in both the snapshot and ``current`` whose brand text differs (NULL differs from a value)."""
    before = merchants.select("merchant_id", F.col("business_name").alias("business_name_before"))
    after = current.select("merchant_id", F.col("business_name").alias("business_name_after"))
    return before.join(after, on="merchant_id", how="inner").where(
        ~F.col("business_name_before").eqNullSafe(F.col("business_name_after"))
    )


def cuisine_tags(merchants: DataFrame) -> DataFrame:
    """Each outlet's tags with how many pieces of its cuisine text equal each tag."""
    tagged = explode_tags(merchants.select("merchant_id", "primary_cuisine_names"))
    return tagged.groupBy("merchant_id", "cuisine").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))


def _sorted_distinct(column: Column) -> Column:
    return F.array_sort(F.collect_set(column))


def tag_catalog(tags: DataFrame) -> DataFrame:
    """Tags grouped by lower-case key: the spellings found and how many outlets use any of them.

    The spellings of one key are few (case variants), so collecting them is bounded.
    """
    named = tags.where(F.col("cuisine") != F.lit(""))
    return named.groupBy(F.lower("cuisine").alias("tag_key")).agg(
        _sorted_distinct(F.col("cuisine")).alias("spellings"),
        F.count_distinct("merchant_id").alias("outlets"),
    )


def brand_name_variants(merchants: DataFrame) -> DataFrame:
    """Brand names that differ only in case or surrounding whitespace, grouped by their normalised key."""
    named = merchants.where(F.col("business_name").isNotNull())
    return (
        named.groupBy(F.lower(strip_whitespace(F.col("business_name"))).alias("brand_key"))
        .agg(
            _sorted_distinct(F.col("business_name")).alias("variants"),
            F.count(F.lit(1)).alias("outlets"),
        )
        .where(F.size("variants") >= 2)
    )
