"""Exactly-once micro-batch sinks.

Each micro-batch writes its result under its own ``batch_id`` partition with
dynamic partition overwrite. Structured Streaming replays an uncommitted
batch with the same id and the same input files, so a replay rewrites the
same partitions with the same rows: a restart after a failure never counts a
batch twice and never loses one. Readers merge the per-batch partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.sources import store

BATCH = "batch_id"
VERSIONS = "_versions"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace this batch's partitions under ``path`` with ``df``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH, *partition_by)
        .parquet(path)
    )


def read_batches(spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Every committed batch's rows under ``path`` (with ``batch_id``); empty when nothing was written yet."""
    if schema is None:
        return spark.read.parquet(path)
    found = store.read_if_stored(spark, path)
    return spark.createDataFrame([], schema.add(BATCH, T.LongType())) if found is None else found


def log_version(spark, path: str, batch_id: int) -> None:
    """Record that the state of ``batch_id`` is complete."""
    row = spark.createDataFrame([(batch_id,)], T.StructType([T.StructField(BATCH, T.LongType())]))
    row.write.mode("append").parquet(f"{path.rstrip('/')}/{VERSIONS}")


def latest_version(spark, path: str, before: int | None = None) -> int | None:
    """The newest recorded state version, optionally older than ``before``."""
    log = store.read_if_stored(spark, f"{path.rstrip('/')}/{VERSIONS}")
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col(BATCH) < F.lit(before))
    value = log.agg(F.max(BATCH)).collect()[0][0]
    return None if value is None else int(value)
