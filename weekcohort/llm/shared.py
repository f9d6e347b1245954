"""Helpers that the corpus operators share."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcohort.sources import store


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Spark hands the zipped package to every executor, so nothing has to be
    installed there and the workers need no search path of the driver's.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        made = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(made)
        _shipped.add(context.applicationId)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it read back.

    Later steps read the files, so the work before them is done once, the
    lineage stays short, and a lost executor costs a read instead of a
    recomputation.
    """
    path = store.new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def with_start(
    rows: DataFrame, group: str, order: list[str], amount: Column, start: str, chunks: int = 4096
) -> DataFrame:
    """Lay the amounts of each group's rows end to end and add where each row starts.

    A group may hold most of the table, so it is never ranked in one task:
    its rows are dealt by hash into ``chunks``, each chunk's total is summed
    with partial aggregation, the totals (at most ``chunks`` a group) are
    accumulated, and rows are accumulated only inside their chunk. ``group``
    must not be null; rows alike in every ``order`` column are interchangeable.
    """
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int")).withColumn(
        "_amount", amount.cast("long")
    )
    totals = dealt.groupBy(group, "_chunk").agg(F.sum("_amount").alias("_total"))
    offsets = totals.select(
        group,
        "_chunk",
        F.coalesce(
            F.sum("_total").over(
                Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(offsets, [group, "_chunk"])
        .withColumn(start, F.col("_offset") + F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .drop("_chunk", "_amount", "_offset")
    )


def small_batches(batch: pa.RecordBatch, text: int, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose column ``text`` holds at most ``most_bytes``, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, split: Callable[[pa.Array], pa.ListArray]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, each word's index among them, and where each text's words start and end."""
    lists = split(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.concatenate(([0], np.cumsum(pc.list_value_length(lists))))
