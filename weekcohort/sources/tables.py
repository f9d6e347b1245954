"""Reading the input tables, with a column and type check on entry."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcohort.sources import schemas


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def check_columns(df: DataFrame, expected: T.StructType, table: str, required: Iterable[str] | None = None) -> DataFrame:
    """Raise ``SchemaMismatch`` unless ``df`` has each required column with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in expected.fields}
    names = list(required) if required is not None else list(wanted)
    problems = []
    for name in names:
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != wanted[name]:
            problems.append(f"column {name} is {actual[name].simpleString()}, expected {wanted[name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast only once a count shows it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so checking a large table is
    cheap. Beyond the bound the frame is returned unmarked and Spark plans a
    shuffle join (or its own broadcast, if its size estimate allows one).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


#: A root that starts so names a schema of the session's catalog instead of a folder.
CATALOG = "catalog:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<schema>.<name>`` for a root ``catalog:<schema>``, else the files ``<root>/<name>.parquet``."""
    if root.startswith(CATALOG):
        return spark.table(f"{root.removeprefix(CATALOG)}.{name}")
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read an input table (see ``open_table``) and check it against the declared schema.

    Only the columns the caller names are required, so a job that needs three
    columns of a wide table neither fails on the others nor reads them.
    """
    df = open_table(spark, root, name)
    expected = schemas.SOURCES[name]
    check_columns(df, expected, name, columns)
    return df.select(*(columns if columns is not None else expected.fieldNames()))


class Sources:
    """The input tables of one data folder or catalog schema, each read and checked once, lazily, on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def bookings(self) -> DataFrame:
        return self.table("bookings")

    def merchants(self) -> DataFrame:
        return self.table("merchants")

    def first_bookings(self) -> DataFrame:
        return self.table("first_bookings")

    def merchant_updates(self) -> DataFrame:
        return self.table("merchant_updates")

    def cities(self) -> DataFrame:
        return self.table("cities")


def schema_report(tables: dict[str, DataFrame], expected: dict[str, T.StructType] | None = None) -> DataFrame:
    """One row per column of each table: type as read, row and NULL counts, and whether the type is as declared.

    Each table is scanned once: a single aggregate computes its row count and
    every column's NULL count, and ``stack`` turns that row into one row per column.
    """
    expected = expected or schemas.SOURCES
    parts = []
    for table_name, df in tables.items():
        declared = {f.name: f.dataType.simpleString() for f in expected[table_name].fields}
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f.name).isNull()).alias(f"__nulls_{i}") for i, f in enumerate(fields)],
        )
        pairs = ", ".join(
            f"'{f.name}', '{f.dataType.simpleString()}', `__nulls_{i}`" for i, f in enumerate(fields)
        )
        stacked = counts.selectExpr(
            "__rows AS rows",
            f"stack({len(fields)}, {pairs}) AS (column_name, spark_type, null_rows)",
        )
        declared_type = F.create_map(*[x for name, t in declared.items() for x in (F.lit(name), F.lit(t))])
        parts.append(
            stacked.select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                "spark_type",
                F.col("rows").cast("long").alias("rows"),
                F.col("null_rows").cast("long").alias("null_rows"),
                F.coalesce(declared_type[F.col("column_name")] == F.col("spark_type"), F.lit(False)).alias("ok"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
