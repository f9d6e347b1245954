"""Several weekly tables under one folder that change together.

A batch writes the weeks of any number of tables to new folders. One record,
a single file added to the log, then makes all of them current at once. Readers
follow the log, so they see every table as before the batch or as after it, and
a run that stops anywhere leaves the state of the last record. The record also
names the request it belongs to, so a restarted run knows which weeks are done.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.sources.store import PARTITION, clustered, read_if_stored

LOG = "_commits"
#: Weeks lie in folders named by this copy of the partition date, which itself stays in the files.
_FOLDER = "_week"
_ENTRY = "request string, output string, week date, folder string, rows long, at long"


class CommittedTables:
    """The weekly tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base.rstrip("/")

    def entries(self) -> DataFrame:
        """The current record of each table and week: ``output, week, folder, rows, request``."""
        log = read_if_stored(self.spark, f"{self.base}/{LOG}")
        if log is None:
            log = self.spark.createDataFrame([], _ENTRY)
        return log.groupBy("output", "week").agg(F.max_by(F.struct("folder", "rows", "request"), "at").alias("last")).select("output", "week", "last.*")

    def finished(self, request: str, output: str) -> set[dt.date]:
        """Weeks of a table that are recorded for this request and were not replaced since."""
        done = self.entries().where((F.col("request") == request) & (F.col("output") == output))
        return {row.week for row in done.select("week").collect()}

    def read(self, output: str, columns: T.StructType, first: dt.date, last: dt.date) -> DataFrame:
        """A table's rows in a closed range of weeks; other weeks' files are not opened."""
        return self._open(self._folders(output), columns, first, last)

    def _folders(self, output: str) -> dict[dt.date, str]:
        held = self.entries().where((F.col("output") == output) & (F.col("rows") > 0))
        return {row.week: row.folder for row in held.select("week", "folder").collect()}

    def _open(self, folders: dict[dt.date, str], columns: T.StructType, first: dt.date, last: dt.date) -> DataFrame:
        paths = [f"{self.base}/{folder}/{_FOLDER}={week}" for week, folder in folders.items() if first <= week <= last]
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def batch(self, request: str) -> Batch:
        return Batch(self, request)


class Batch:
    """Weeks of several tables, written but not yet current; ``commit`` makes them so."""

    def __init__(self, tables: CommittedTables, request: str):
        self.tables, self.request = tables, request
        self._written: dict[str, dict[dt.date, tuple[str, int]]] = {}

    def write(self, output: str, rows: DataFrame, weeks: Iterable[dt.date]) -> None:
        """Store what ``rows`` has of ``weeks`` as these weeks of table ``output``."""
        weeks, spark = sorted(set(weeks)), self.tables.spark
        folder = f"{output}/{uuid.uuid4().hex}"
        path = f"{self.tables.base}/{folder}"
        clustered(rows.where(F.col(PARTITION).isin(weeks))).withColumn(_FOLDER, F.col(PARTITION)).write.partitionBy(_FOLDER).parquet(path)
        counts = dict(spark.read.schema(rows.schema).parquet(path).groupBy(PARTITION).count().collect())
        self._written[output] = {week: (folder, counts.get(week, 0)) for week in weeks}

    def read(self, output: str, columns: T.StructType, first: dt.date, last: dt.date) -> DataFrame:
        """Like ``CommittedTables.read``, as it will be after this batch."""
        folders = self.tables._folders(output)
        for week, (folder, rows) in self._written.get(output, {}).items():
            folders.pop(week, None)
            if rows:
                folders[week] = folder
        return self.tables._open(folders, columns, first, last)

    def commit(self) -> None:
        """Make all written weeks current, in one step."""
        now = time.time_ns()
        entries = [(self.request, output, week, folder, rows, now) for output, weeks in self._written.items() for week, (folder, rows) in weeks.items()]
        self.tables.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.tables.base}/{LOG}")
