"""Weekly partitioned storage of rollups and reports.

Tables are Parquet folders partitioned by ``partition_date`` (a Monday).
Writes replace whole requested weeks and leave every other week as it was:

* ``write_weeks`` replaces all requested weeks in one job with dynamic
  partition overwrite, then overwrites each requested week that got no rows
  with an empty partition, so stale rows of that week disappear too.
* ``write_weeks_resumable`` commits week by week. Each commit writes the week
  to a new folder and then records that folder in a progress log beside the
  data. ``read_committed_weeks`` follows the log, so a reader sees a week as it
  was before a commit or after it, never in between, also when the job stops
  while it writes. A restarted run with the same request skips finished weeks.

For the week-by-week commits the rows are first written once to a staging
folder, so each commit reads that materialized result instead of
recomputing the plan, and the lineage stays short however many weeks are
committed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "partition_date"
PROGRESS = "_progress"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent on a local-mode session (a laptop or a test),
    a fresh folder is made and registered as the checkpoint directory; a
    cluster session without the setting is an error rather than a silent
    write to one machine's disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if folder:
        return folder.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master.startswith("local"):
        import tempfile

        folder = tempfile.mkdtemp(prefix="weekcohort-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's stored tables."""
    return f"{shared_dir(spark)}/weekcohort/{label}-{uuid.uuid4().hex[:12]}"


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was stored there yet.

    Only a missing or still empty folder counts as not stored. Any other
    error, such as a damaged file, is raised: taking it for an empty table
    would repeat or lose work.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _empty_like(df: DataFrame) -> DataFrame:
    data_cols = [c for c in df.columns if c != PARTITION]
    return df.sparkSession.createDataFrame([], df.select(*data_cols).schema)


def clustered(df: DataFrame) -> DataFrame:
    """Group rows of one week into few output files.

    A rebalance on the partition column lets adaptive execution size the
    write tasks: small weeks share a task and file, while a week larger than
    the advisory partition size is split over several tasks instead of
    landing in one.
    """
    return df.hint("rebalance", PARTITION)


def _week_path(path: str, week: dt.date) -> str:
    return f"{path.rstrip('/')}/{PARTITION}={week.isoformat()}"


def _stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a staging folder beside ``path`` and return it read back."""
    staging = f"{path.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    clustered(df).write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
    return df.sparkSession.read.parquet(staging)


def _week_files(df: DataFrame, path: str, weeks: Sequence[dt.date]) -> dict[dt.date, set[str]]:
    """Names of the files stored for each of ``weeks``; Spark only lists the folders."""
    try:
        files = df.sparkSession.read.schema(df.schema).parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    return {week: {f for f in files if f"/{PARTITION}={week.isoformat()}/" in f} for week in weeks}


def write_weeks(df: DataFrame, path: str, weeks: Sequence[dt.date]) -> None:
    """Store the rows of ``weeks`` under ``path``, replacing exactly those weeks.

    One job writes every requested week that has rows; dynamic partition
    overwrite leaves all other partitions alone. Files get new names with every
    write, so a week that still has its old ones got no rows. It is overwritten
    with an empty partition, so that its stale rows disappear too.
    """
    weeks = sorted(set(weeks))
    if not weeks:
        return
    before = _week_files(df, path, weeks)
    (
        clustered(df.where(F.col(PARTITION).isin(weeks)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    after = _week_files(df, path, weeks)
    for week in weeks:
        if after[week] == before[week]:
            _empty_like(df).write.mode("overwrite").parquet(_week_path(path, week))


def finished_weeks(spark: SparkSession, path: str, request: str) -> set[dt.date]:
    """Weeks already committed for ``request`` according to the progress log."""
    log = f"{path.rstrip('/')}/{PROGRESS}"
    done = read_if_stored(spark, log)
    if done is None:
        return set()
    return {r[0] for r in done.where(F.col("request") == request).select("week").distinct().collect()}


def _record(spark: SparkSession, path: str, request: str, week: dt.date, folder: str) -> None:
    row = spark.createDataFrame([(request, week, folder, time.time_ns())], "request string, week date, folder string, at long")
    row.write.mode("append").parquet(f"{path.rstrip('/')}/{PROGRESS}")


def write_weeks_resumable(
    df: DataFrame,
    path: str,
    weeks: Sequence[dt.date],
    request: str,
    max_weeks: int | None = None,
) -> list[dt.date]:
    """Commit ``weeks`` one at a time, skipping weeks the progress log already holds for ``request``.

    ``max_weeks`` bounds how many weeks this call commits (a run budget); the
    rest are left for the next call. Returns the weeks committed by this call.
    """
    spark = df.sparkSession
    todo = sorted(set(weeks) - finished_weeks(spark, path, request))
    if max_weeks is not None:
        todo = todo[:max_weeks]
    if not todo:
        return []
    staged = _stage(df.where(F.col(PARTITION).isin(todo)), path)
    for week in todo:
        folder = f"week-{week.isoformat()}-{uuid.uuid4().hex}"
        staged.where(F.col(PARTITION) == F.lit(week)).write.parquet(f"{path.rstrip('/')}/{folder}")
        _record(spark, path, request, week, folder)
    return todo


def read_committed_weeks(
    spark: SparkSession, path: str, schema: T.StructType, first_week: dt.date | None = None, last_week: dt.date | None = None
) -> DataFrame:
    """The last commit of each week in ``[first_week, last_week]``; other weeks' files are not opened."""
    log = read_if_stored(spark, f"{path.rstrip('/')}/{PROGRESS}")
    commits = [] if log is None else log.groupBy("week").agg(F.max_by("folder", "at").alias("folder")).collect()
    folders = [
        f"{path.rstrip('/')}/{c.folder}"
        for c in commits
        if (first_week is None or c.week >= first_week) and (last_week is None or c.week <= last_week)
    ]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_weeks(
    spark: SparkSession,
    path: str,
    first_week: dt.date | None = None,
    last_week: dt.date | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a stored weekly table, keeping only partitions in ``[first_week, last_week]``.

    The range is a filter on the partition column, so Spark lists and reads
    only those partition folders. Columns come back in ``schema`` order when given.
    """
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if first_week is not None:
        df = df.where(F.col(PARTITION) >= F.lit(first_week))
    if last_week is not None:
        df = df.where(F.col(PARTITION) <= F.lit(last_week))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def request_key(*parts: object) -> str:
    """A stable identity for a write request, used by the progress log."""
    return "/".join(p.isoformat() if isinstance(p, dt.date) else str(p) for p in parts)

