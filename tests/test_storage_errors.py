"""Damaged stored tables stop a run; only missing or empty ones count as not stored yet."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcohort.functions.tags import strip_whitespace
from weekcohort.sources import store
from weekcohort.streaming import jobs, sinks

WEEK = dt.date(2025, 6, 2)


def damaged(folder) -> None:
    """Leave a file that is no Parquet file, made up for this test."""
    folder.mkdir(parents=True)
    (folder / "part-00000.parquet").write_bytes(b"not a table" * 10)


def test_missing_and_empty_tables_are_not_stored_yet(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    assert store.read_if_stored(spark, str(tmp_path / "missing")) is None
    assert store.read_if_stored(spark, str(tmp_path / "empty")) is None
    assert store.finished_weeks(spark, str(tmp_path / "missing"), "r") == set()
    assert sinks.latest_version(spark, str(tmp_path / "missing")) is None


def test_a_damaged_progress_log_stops_the_run(spark, tmp_path):
    damaged(tmp_path / store.PROGRESS)
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        store.finished_weeks(spark, str(tmp_path), "r")


def test_a_damaged_version_log_stops_the_run(spark, tmp_path):
    damaged(tmp_path / sinks.VERSIONS)
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        sinks.latest_version(spark, str(tmp_path))


def test_a_damaged_sink_stops_the_run(spark, tmp_path):
    damaged(tmp_path / "feed")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        sinks.read_batches(spark, str(tmp_path / "feed"), sinks.T.StructType()).count()


def test_weeks_without_rows_are_cleared(spark, tmp_path):
    weeks, path = [WEEK, WEEK + dt.timedelta(7)], str(tmp_path / "weekly")
    rows = spark.createDataFrame([(1, w) for w in weeks], "n int, partition_date date")
    store.write_weeks(rows, path, weeks)
    store.write_weeks(rows.where("n = 2"), path, weeks[:1])
    assert [r.partition_date for r in store.read_weeks(spark, path, schema=rows.schema).collect()] == weeks[1:]


def test_a_stop_during_a_commit_leaves_the_week_as_it_was(spark, tmp_path, monkeypatch):
    weeks, path = [WEEK, WEEK + dt.timedelta(7)], str(tmp_path / "weekly")
    old = spark.createDataFrame([(1, w) for w in weeks], "n int, partition_date date")
    new = old.withColumn("n", F.lit(2))

    def stored() -> list[int]:
        return [r.n for r in store.read_committed_weeks(spark, path, old.schema).orderBy("partition_date").collect()]

    def stop(*args) -> None:
        raise KeyboardInterrupt

    assert stored() == []
    store.write_weeks_resumable(old, path, weeks, "old")
    store.write_weeks_resumable(new, path, weeks, "new", max_weeks=1)
    with monkeypatch.context() as patch:
        patch.setattr(store, "_record", stop)  # the week's files are written, its record is not
        with pytest.raises(KeyboardInterrupt):
            store.write_weeks_resumable(new, path, weeks, "new")
    assert stored() == [2, 1]
    assert store.write_weeks_resumable(new, path, weeks, "new") == weeks[1:] and stored() == [2, 2]
    assert store.read_committed_weeks(spark, path, old.schema, weeks[1]).count() == 1


def test_the_deadline_does_not_follow_the_session_zone(spark):
    # the clocks of America/New_York change on 2025-03-09
    rows = spark.createDataFrame([(10, "2025-03-04 12:00:00", h) for h in range(-3, 4)], "city_id int, day string, hours int").select(
        "city_id", "hours", F.col("day").cast("timestamp_ntz").alias("date_local"), F.timestamp_seconds(F.lit(1742169600) + F.col("hours") * 3600).alias("ingested_at")
    )
    offsets, accepted = spark.createDataFrame([(10, 0)], "city_id int, utc_offset_minutes int"), {}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            accepted[zone] = sorted(r.hours for r in jobs.accept_on_time(rows, offsets).select("hours").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert accepted["UTC"] == accepted["America/New_York"] == [-3, -2, -1, 0]


def test_all_white_space_is_stripped(spark):
    text = spark.createDataFrame([("　 Thai  ",)], "t string").select(strip_whitespace(F.col("t"))).first()[0]
    assert text == "Thai"
