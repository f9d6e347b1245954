"""Catalog tables: inputs under their schema's name, and weekly tables that are kept between runs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.sources.store import PARTITION, clustered
from weekcohort.sources.tables import table_path


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    """Make a catalog schema whose tables lie in ``folder``, unless it exists."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{folder}'")


def register_inputs(spark: SparkSession, schema: str, root: str, names: Iterable[str]) -> None:
    """Name the Parquet tables of a folder ``<schema>.<name>``; their files stay where they are."""
    for name in names:
        if not spark.catalog.tableExists(f"{schema}.{name}"):
            spark.catalog.createTable(f"{schema}.{name}", path=table_path(root, name), source="parquet")


class WeeklyTable:
    """A catalog table with a partition for each week, each replaced as a whole.

    New rows of a week are written to a folder of their own. Only then the
    week's partition is pointed there, so a reader of the table sees the week as
    it was or as it is now, and a run that stops while it writes changes nothing.
    Earlier files stay until someone removes them.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, columns: T.StructType):
        self.spark, self.name, self.folder = spark, name, folder.rstrip("/")
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{self.folder}'")

    def replace(self, rows: DataFrame, weeks: Iterable[dt.date]) -> None:
        """Let ``rows`` be all there is of ``weeks``; other weeks stay as they are."""
        weeks = sorted(set(weeks))
        written = f"{self.folder}/{uuid.uuid4().hex}"
        clustered(rows.where(F.col(PARTITION).isin(weeks))).write.partitionBy(PARTITION).parquet(written)
        files = self.spark.read.schema(rows.schema).parquet(written).inputFiles()
        for week in weeks:
            partition, place = f"PARTITION ({PARTITION} = '{week}')", f"{PARTITION}={week}"
            if any(f"/{place}/" in file for file in files):
                self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition} LOCATION '{written}/{place}'")
                self.spark.sql(f"ALTER TABLE {self.name} {partition} SET LOCATION '{written}/{place}'")
            else:
                self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition}")

    def weeks(self, first: dt.date, last: dt.date) -> DataFrame:
        """The rows of a closed range of weeks; no other partition is opened."""
        return self.spark.table(self.name).where(F.col(PARTITION).between(F.lit(first), F.lit(last)))

    def place(self, week: dt.date) -> str | None:
        """The folder that holds a week now, or None if the week has no rows."""
        known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        if f"{PARTITION}={week}" not in known:
            return None
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name} PARTITION ({PARTITION} = '{week}')").collect()
        return next(row.data_type for row in details if row.col_name == "Location")

    def keep_first(self, week: dt.date, folder: str) -> None:
        """Take a week from files that another table wrote, unless this table has the week already."""
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({PARTITION} = '{week}') LOCATION '{folder}'")
