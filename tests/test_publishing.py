"""Publication runs: what the kept rollup holds, what later runs change, and what a stop leaves."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcohort.functions import dates
from weekcohort.operators.rollup import weekly_rollup
from weekcohort.plans import jobs, publishing
from weekcohort.sources import catalog, commits, store
from weekcohort.sources.schemas import ROLLUP
from weekcohort.sources.tables import Sources

S = jobs.DEFAULT
OUTPUTS = ["rollup", "brand_lifecycle", "cuisine_lifecycle", "brand_churn"]


def rows(df) -> list[tuple]:
    return sorted((tuple(f"{v:.6f}" if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def publication(spark, data_dir):
    folder = store.new_run_dir(spark, "publication-test")
    schema = f"sales_{folder[-12:]}"
    catalog.create_schema(spark, schema, folder)
    catalog.register_inputs(spark, schema, str(data_dir / "odd"), ["bookings", "merchants", "first_bookings"])
    return publishing.WeeklyPublication(spark, schema, folder, S.history_start)


def week_files(table) -> dict[str, set[str]]:
    found = {}
    for row in table.spark.table(table.name).select("partition_date", "_metadata.file_path").distinct().collect():
        found.setdefault(row.partition_date, set()).add(row.file_path)
    return found


def test_runs_keep_the_rollup_current_and_reports_as_published(spark, publication):
    days = [dt.date(2025, 6, 9), dt.date(2025, 6, 16), dt.date(2025, 6, 23)]
    publication.refresh_rollup(days[0])
    publication.publish_reports(days[0])
    published = rows(spark.table(f"{publication.schema}.brand_lifecycle"))
    for before, day in zip(days, days[1:]):
        files = week_files(publication.rollup)
        rewritten = publication.refresh_rollup(day, before)
        now = week_files(publication.rollup)
        assert rewritten[-1] == dates.add_weeks(day, -1) and len(rewritten) < len(now)
        assert {week for week in now if now[week] != files.get(week)} == set(rewritten)
        publication.publish_reports(day)
        src = publication.inputs
        visible = src.bookings().where(F.col("ingested_at") <= dates.instant(f"{day} 00:00:00"))
        whole = weekly_rollup(visible, src.merchants(), S.history_start, rewritten[-1]).where(F.col("week_of") <= F.lit(rewritten[-1]))
        assert rows(spark.table(publication.rollup.name).select(*ROLLUP.fieldNames())) == rows(whole.select(*ROLLUP.fieldNames()))
    first = spark.table(f"{publication.schema}.brand_lifecycle").where(F.col("week_of") == F.lit(dates.add_weeks(days[0], -1)))
    assert published and rows(first) == published
    for name in publication.REPORTS:
        assert spark.table(f"{publication.schema}.{name}").select("partition_date").distinct().count() == 3


def test_reports_open_only_the_bookings_of_their_week(spark, publication):
    day = dt.date(2025, 6, 23)
    week = dates.add_weeks(day, -1)
    read, table = [], publishing.first_order_rows

    def watched(bookings, *others):
        read.extend(bookings.select("_metadata.file_path").distinct().collect())
        return table(bookings, *others)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(publishing, "first_order_rows", watched)
        publication.publish_reports(day)
    assert read and all(f"/partition_date={week}/" in row.file_path for row in read)


def test_restated_reports_equal_those_of_all_bookings(spark, publication):
    first, last = dt.date(2025, 6, 2), dt.date(2025, 6, 16)
    src, schema = publication.inputs, publication.schema
    before = {name: rows(spark.table(f"{schema}.{name}")) for name in publication.REPORTS}
    changed = publication.restate_reports(first, last).collect()
    assert changed and {r.report for r in changed} == set(publication.REPORTS)
    rollup = weekly_rollup(src.bookings(), src.merchants(), dates.add_weeks(first, -8), last)
    weeks = dates.mondays(first, last)
    now = [row for week in weeks for row in rows(publishing.reports.brand_lifecycle(rollup, src.bookings(), src.first_bookings(), src.merchants(), week))]
    assert rows(spark.table(f"{schema}.brand_lifecycle")) == sorted(now, key=str)

    old, new = ({(r[0], r[1]): r for r in version} for version in (before["brand_lifecycle"], now))
    wanted = {key: "removed" if key not in new else "added" if key not in old else "changed" for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    found = {(r.segment, r.week_of): r for r in changed if r.report == "brand_lifecycle"}
    assert {key: r.change for key, r in found.items()} == wanted
    for key, r in found.items():
        assert r.published_customers == (old[key][2] if key in old else None) and r.restated_customers == (new[key][2] if key in new else None)
        assert r.restated_orders == (sum(new[key][7:11]) if key in new else None)
    for name in publication.REPORTS:
        weeks = {r.week_of for r in changed if r.report == name}
        kept = spark.table(f"{schema}.{name}_published")
        assert rows(kept) == [r for r in before[name] if r[-1] in weeks]
    assert publication.restate_reports(first, last).count() == 0


def test_report_differences(spark):
    week = dt.date(2025, 6, 2)
    columns = "cuisine string, distinct_pax_id long, a_no_of_orders long, b_no_of_orders long, gmv double, partition_date date"
    old = [(None, 1, 1, 2, 5.0, week), ("", 1, 1, 0, None, week), ("gone", 2, 1, 1, 1.0, week), ("same", 1, 1, 1, 1.0, week), ("null", 1, 1, 1, None, week)]
    new = [(None, 1, 1, 3, 5.0, week), ("", 1, 1, 0, None, week), ("came", 3, 0, 4, 1.0, week), ("same", 1, 1, 1, 1.0 + 1e-9, week), ("null", 1, 1, 1, 0.0, week)]
    found = publishing.report_differences("r", spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(
        [
            ("r", None, week, "changed", 1, 1, 3, 4),
            ("r", "gone", week, "removed", 2, None, 2, None),
            ("r", "came", week, "added", None, 3, None, 4),
            ("r", "null", week, "changed", 1, 1, 2, 2),
        ],
        key=str,
    )


def test_jobs_read_catalog_tables(spark, data_dir, publication):
    assert rows(jobs.first_order_by_brand(spark, f"catalog:{publication.schema}")) == rows(jobs.first_order_by_brand(spark, str(data_dir / "odd")))


def test_a_week_without_rows_is_emptied(spark, tmp_path):
    week = dt.date(2025, 6, 2)
    schema = f"emptied_{tmp_path.name.replace('-', '_')}"
    catalog.create_schema(spark, schema, str(tmp_path))
    made = spark.createDataFrame([(1, week), (2, dates.add_weeks(week, 1))], "n int, partition_date date")
    table = catalog.WeeklyTable(spark, f"{schema}.t", str(tmp_path / "t"), made.schema)
    table.replace(made, [week, dates.add_weeks(week, 1)])
    table.replace(made.where("n > 2"), [week])
    assert [r.n for r in spark.table(table.name).collect()] == [2]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", [*OUTPUTS, "commit"])
def test_a_stopped_backfill_goes_on(spark, data_dir, monkeypatch, stop_at):
    src = Sources(spark, str(data_dir / "odd"))
    first, last = dt.date(2025, 6, 2), dt.date(2025, 6, 23)

    def run(tables: commits.CommittedTables):
        return rows(publishing.backfill_reports(tables, src.bookings(), src.first_bookings(), src.merchants(), first, last, weeks_at_once=2))

    tables = commits.CommittedTables(spark, store.new_run_dir(spark, "stopped"))
    write, commit, calls = commits.Batch.write, commits.Batch.commit, []

    def stopping_write(batch, output, df, weeks):
        write(batch, output, df, weeks)
        calls.append(output)
        if output == stop_at and calls.count(output) == 2:  # in the second batch
            raise Stopped

    def stopping_commit(batch):
        calls.append("commit")
        if stop_at == "commit" and calls.count("commit") == 2:
            raise Stopped
        commit(batch)

    with monkeypatch.context() as patch:
        patch.setattr(commits.Batch, "write", stopping_write)
        patch.setattr(commits.Batch, "commit", stopping_commit)
        with pytest.raises(Stopped):
            run(tables)
    done = tables.entries().groupBy("output").agg(F.max("week")).collect()
    assert {r[0] for r in done} == set(OUTPUTS) and {r[1] for r in done} == {dates.add_weeks(first, 1)}
    finished = {(r.output, r.week): r.folder for r in tables.entries().collect()}
    result = run(tables)
    after = {(r.output, r.week): r.folder for r in tables.entries().collect()}
    assert finished.items() <= after.items() and len(after) == 12 + 3 * 4
    assert run(tables) == result and {(r.output, r.week): r.folder for r in tables.entries().collect()} == after
    if stop_at == "commit":
        straight = commits.CommittedTables(spark, store.new_run_dir(spark, "straight"))
        assert run(straight) == result
        held = [rows(t.read("rollup", ROLLUP, dates.add_weeks(first, -8), last)) for t in (tables, straight)]
        assert held[0] == held[1] and held[0]


def test_report_weeks_are_mondays(spark):
    with pytest.raises(ValueError, match="Monday"):
        publishing.backfill_reports(None, None, None, None, dt.date(2025, 6, 3), dt.date(2025, 6, 9))
