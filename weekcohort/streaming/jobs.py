"""Continuous versions of the rollup, customer counts, first-order feed and outlet dimension.

Each function starts a Structured Streaming query over a stream of rows
(``spark.readStream`` of any source with the declared schema) and writes
through an exactly-once sink (see ``sinks``); a matching ``read_*`` function
returns the current result. Progress lives in the query's checkpoint
folder, so stopping and starting again with the same folders resumes where
the query left off, without losing or double counting rows.

The rollup and the customer counts work on a batch alone: rows are aggregated
within it and written as mergeable partial results (sums, counts, minima,
maxima, customer sets), and readers merge them with one more aggregate. The
first-order feed also reads the codes it has emitted so far, and the outlet
dimension is changed in place, in the parts that a batch concerns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekcohort.functions import dates
from weekcohort.operators import outlets
from weekcohort.operators.rollup import aggregate_rollup, attach_merchants, merge_rollup, qualifying_bookings
from weekcohort.sources import store
from weekcohort.sources.keyed import KeyedTable
from weekcohort.sources.schemas import ROLLUP_KEY
from weekcohort.sources.tables import broadcast_if_small
from weekcohort.streaming import sinks


def _start(stream: DataFrame, handler, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def city_offsets(cities: DataFrame) -> DataFrame:
    """Each city's UTC offset, marked for broadcast once its size is checked."""
    return broadcast_if_small(cities.select("city_id", "utc_offset_minutes"))


def accept_on_time(rows: DataFrame, offsets: DataFrame, grace_days: int = 7) -> DataFrame:
    """Rows that arrived at most ``grace_days`` after their order week closed.

    A week closes at the following Monday 00:00 local time of the row's city
    (``offsets`` from ``city_offsets``). The rule depends only on the row, so
    the accepted set does not depend on how the stream was cut into batches.
    """
    placed = rows.join(offsets, on="city_id", how="left")
    last_local = F.date_add(dates.week_start(dates.order_date(placed)), 7 + int(grace_days)).cast("timestamp_ntz")
    deadline = dates.local_to_instant(last_local, F.col("utc_offset_minutes"))
    return placed.where(F.col("ingested_at") <= deadline).drop("utc_offset_minutes")


def shuffled_outlets(merchants: DataFrame) -> DataFrame:
    """The outlets, marked to be joined by a shuffle.

    Every batch joins them anew. If Spark broadcast them, the whole table would
    pass through its driver once for each batch.
    """
    return merchants.hint("merge")


# --- continuous weekly rollup ----------------------------------------------------


def start_weekly_rollup(
    bookings: DataFrame,
    merchants: DataFrame,
    cities: DataFrame,
    table: str,
    checkpoint: str,
    start: dt.date,
    end: dt.date,
    city_id: int = 10,
    state: str = "COMPLETED",
    grace_days: int = 7,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the weekly rollup from a booking stream; rows later than the grace period are dropped.

    Each batch stores its partial rollup by ``partition_date``; ``read_weekly_rollup`` merges them.
    """

    offsets = city_offsets(cities)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = accept_on_time(qualifying_bookings(batch, start, end, city_id, state), offsets, grace_days)
        partial = aggregate_rollup(attach_merchants(rows, shuffled_outlets(merchants)))
        sinks.write_batch(partial, table, batch_id, ("partition_date",))

    return _start(bookings, handle, checkpoint, "weekly_rollup_stream", trigger)


def read_weekly_rollup(spark: SparkSession, table: str) -> DataFrame:
    """The streamed rollup so far: partial rollups of all batches merged per key."""
    return merge_rollup(sinks.read_batches(spark, table)).select(*ROLLUP_KEY, "no_of_orders", "gmv_usd", "promo_expense_usd", "min_date_local", "max_date_local", "partition_date")


# --- running customers and orders per brand and week ---------------------------------


def start_brand_week_customers(
    bookings: DataFrame,
    merchants: DataFrame,
    table: str,
    checkpoint: str,
    start: dt.date,
    end: dt.date,
    city_id: int = 10,
    state: str = "COMPLETED",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep, per batch, each (brand, week, customer) with its order count; every row counts however late."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = attach_merchants(qualifying_bookings(batch, start, end, city_id, state), shuffled_outlets(merchants))
        members = rows.groupBy(
            "business_name", dates.week_start(dates.order_date(rows)).alias("week_of"), "passenger_id"
        ).agg(F.count(F.lit(1)).alias("orders"))
        sinks.write_batch(members, table, batch_id, ("week_of",))

    return _start(bookings, handle, checkpoint, "brand_week_customers_stream", trigger)


def read_brand_week_customers(spark: SparkSession, table: str) -> DataFrame:
    """Distinct customers and orders per brand and week over all batches so far."""
    members = sinks.read_batches(spark, table)
    return members.groupBy("business_name", "week_of").agg(
        F.count_distinct("passenger_id").alias("customers"), F.sum("orders").alias("orders")
    )


# --- feed of first-time customer orders --------------------------------------------------


def start_first_order_feed(
    bookings: DataFrame,
    first_bookings: DataFrame,
    merchants: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit each first-time customer order once, from the first batch that delivers it.

    Within a batch the earliest copy of a code is kept; codes emitted by
    earlier batches are skipped, so re-deliveries and replays emit nothing new.
    """
    spark = bookings.sparkSession
    milestones = first_bookings.where(F.col("first_booking_code").isNotNull()).select(
        "passenger_id", F.col("first_booking_code").alias("booking_code")
    ).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.join(milestones, on=["passenger_id", "booking_code"], how="inner")
        earliest = firsts.groupBy("booking_code").agg(
            F.min(F.struct("ingested_at", "passenger_id", "merchant_id", "date_local")).alias("e")
        ).select(
            "booking_code",
            F.col("e.passenger_id").alias("passenger_id"),
            F.col("e.merchant_id").alias("merchant_id"),
            F.col("e.date_local").alias("date_local"),
            F.col("e.ingested_at").alias("first_ingested_at"),
        )
        emitted = store.read_if_stored(spark, table)
        if emitted is not None:
            emitted = emitted.where(F.col(sinks.BATCH) < F.lit(batch_id)).select("booking_code")
            earliest = earliest.join(emitted, on="booking_code", how="left_anti")
        branded = earliest.join(shuffled_outlets(merchants.select("merchant_id", "business_name")), on="merchant_id", how="left")
        out = branded.select("booking_code", "passenger_id", "business_name", "date_local", "first_ingested_at")
        sinks.write_batch(out, table, batch_id)

    return _start(bookings, handle, checkpoint, "first_order_feed_stream", trigger)


def read_first_order_feed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("booking_code", "passenger_id", "business_name", "date_local", "first_ingested_at")


# --- outlet dimension kept current from the change feed ------------------------------------


def _outlet_table(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, "merchant_id", outlets.STATE)


def start_merchant_upsert(
    changes: DataFrame,
    merchants: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply the outlet change feed as it arrives, in any order.

    The stored dimension keeps, per outlet, its values and the ``(changed_at,
    change_id)`` of the last applied change, and marks of deleted outlets. A
    change replaces an outlet only when its key is greater, so repeats, replays
    and late arrivals are harmless. A batch rewrites only the parts of the table
    that hold its outlets.
    """
    stored = _outlet_table(changes.sparkSession, table)
    stored.create(outlets.snapshot_state(merchants))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored.upsert(batch, outlets.changed_state)

    return _start(changes, handle, checkpoint, "merchant_upsert_stream", trigger)


def read_merchant_dimension(spark: SparkSession, table: str) -> DataFrame:
    """The current outlet dimension."""
    return outlets.standing_outlets(_outlet_table(spark, table).read())
