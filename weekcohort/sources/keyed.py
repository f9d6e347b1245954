"""A stored table that is changed in place by key."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.sources.store import read_if_stored

LOG = "_parts"
_PART = "_part"


class KeyedTable:
    """Rows dealt by the hash of ``key`` into ``parts`` folders, of which a change rewrites only those it concerns.

    Changed parts are written to a new folder, and one record, a single file
    added to the log, makes them current together. A writer that stops before
    leaves the table as it was. ``parts`` must stay the same for a table's life;
    it bounds what the log has per change and should grow with the table's size.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, columns: T.StructType, parts: int = 64):
        self.spark, self.path, self.key, self.columns, self.parts = spark, path.rstrip("/"), key, columns, parts

    def part_of(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def folders(self) -> dict[int, str]:
        """Where each part lies; empty if nothing was stored yet."""
        log = read_if_stored(self.spark, f"{self.path}/{LOG}")
        return {} if log is None else dict(log.groupBy("part").agg(F.max_by("folder", "at")).collect())

    def read(self, parts: set[int] | None = None) -> DataFrame:
        """The current rows, of all parts or only of some."""
        wanted = [f"{self.path}/{folder}/{_PART}={part}" for part, folder in self.folders().items() if folder and (parts is None or part in parts)]
        return self.spark.read.schema(self.columns).parquet(*wanted) if wanted else self.spark.createDataFrame([], self.columns)

    def _replace(self, rows: DataFrame, parts: set[int]) -> None:
        folder = uuid.uuid4().hex
        path = f"{self.path}/{folder}"
        rows.select(*self.columns.fieldNames(), self.part_of().alias(_PART)).hint("rebalance", _PART).write.partitionBy(_PART).parquet(path)
        files = self.spark.read.schema(self.columns).parquet(path).inputFiles()
        now = time.time_ns()
        log = [(part, folder if any(f"/{_PART}={part}/" in file for file in files) else "", now) for part in sorted(parts)]
        self.spark.createDataFrame(log, "part int, folder string, at long").coalesce(1).write.mode("append").parquet(f"{self.path}/{LOG}")

    def create(self, rows: DataFrame) -> None:
        """Store the first rows, unless the table has been stored already."""
        if not self.folders():
            self._replace(rows, set(range(self.parts)))

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> set[int]:
        """Put ``merge(current rows, changes)`` in place of the parts that hold a changed key; returns these parts."""
        parts = {row[0] for row in changes.select(self.part_of()).distinct().collect()}
        if parts:
            self._replace(merge(self.read(parts), changes), parts)
        return parts
