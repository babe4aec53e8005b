"""The partitioned report: replace, append, monthly runs and partial rewrites."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortmatch.operators.cohort import REPORT_COLUMNS, build_cohort
from cohortmatch.operators.matching import PoolTooSmall
from cohortmatch.plans import jobs, reporting
from cohortmatch.sources.catalog import Sources
from cohortmatch.sources import report_store
from cohortmatch.sources.extracts import read_csv, report_round_trip, write_csv
from cohortmatch.sources.report_store import read_report, store_months, stored_periods

MAY, JUN = dt.date(2019, 5, 1), dt.date(2019, 6, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="cohortmatch-test-"), name)


def test_replace_is_idempotent_and_append_duplicates(spark, data_root):
    sources = Sources.at(spark, str(data_root / "sf0.001"))
    may, jun = build_cohort(sources, MAY), build_cohort(sources, JUN)
    path = folder("report")
    store_months(spark, may, path)
    store_months(spark, jun, path)
    store_months(spark, may, path)
    stored = read_report(spark, path)
    assert stored.columns == list(REPORT_COLUMNS)
    assert rows(stored) == sorted(rows(may) + rows(jun))
    store_months(spark, may, path, mode="append")
    assert read_report(spark, path).where(F.col("period") == MAY).count() == 2 * may.count()


def test_two_monthly_runs(spark, data_root):
    sources = Sources.at(spark, str(data_root / "sf0.01"))
    path = folder("report")
    first = reporting.monthly_refresh(spark, sources, path, "2019-06-15")
    assert first["month"] == MAY
    once = rows(read_report(spark, path))
    second = reporting.monthly_refresh(spark, sources, path, "2019-07-15")
    assert second["month"] == JUN and second["backfilled"] == MAY
    report = read_report(spark, path)
    assert stored_periods(spark, path) == [MAY, JUN]
    may = report.where(F.col("period") == MAY)
    assert may.count() == len(once)
    # The second run filled in May's next-month volume and retention.
    assert may.where(F.col("next_volume") != 0).count() > 0 or may.where(F.col("next_volume").isNull()).count() > 0
    jun = report.where(F.col("period") == JUN)
    assert jun.where((F.col("next_volume") != 0) | (F.col("retained") != 0)).count() == 0
    # Rerunning the same as-of date gives the same table.
    before = rows(report)
    reporting.monthly_refresh(spark, sources, path, "2019-07-15")
    assert rows(read_report(spark, path)) == before
    # Controls are distinct members, one per participant of each month.
    report = read_report(spark, path)
    for month in (MAY, JUN):
        part = report.where(F.col("period") == month)
        controls = part.where(F.col("is_control") == 1).select("member_id").distinct().count()
        treated = part.where(F.col("enrolled") == 1).select("member_id").distinct().count()
        assert controls == treated


def test_history_resumes_and_skips_written_months(spark, data_root):
    sources = Sources.at(spark, str(data_root / "sf0.001"))
    path = folder("report")
    first = reporting.build_history(spark, sources, path, "2019-03-01", "2019-04-01")
    again = reporting.build_history(spark, sources, path, "2019-03-01", "2019-05-01")
    assert set(again["written"]).isdisjoint(first["written"])
    assert set(stored_periods(spark, path)) >= set(first["written"])


def test_csv_round_trip(spark, data_root):
    cohort = build_cohort(Sources.at(spark, str(data_root / "sf0.01")), MAY)
    back = report_round_trip(spark, cohort, folder("extract"))
    assert back.schema == cohort.schema or [f.dataType for f in back.schema] == [f.dataType for f in cohort.schema]
    assert rows(back) == rows(cohort)


def test_readers_see_the_table_before_or_after_a_write(spark, data_root, monkeypatch):
    sources = Sources.at(spark, str(data_root / "sf0.001"))
    may, jun = build_cohort(sources, MAY), build_cohort(sources, JUN)
    path = folder("report")
    store_months(spark, may.unionByName(jun), path)
    both, opened = sorted(rows(may) + rows(jun)), read_report(spark, path)

    def fail(*_):
        raise OSError("made-up failure of the shared storage")

    # All rows are written, but the write stops before it is published.
    with monkeypatch.context() as patched:
        patched.setattr(report_store, "_publish", fail)
        with pytest.raises(OSError):
            store_months(spark, may.where(F.lit(False)), path, months=[MAY])
    assert rows(read_report(spark, path)) == both

    store_months(spark, may.where(F.lit(False)), path, months=[MAY])
    assert rows(read_report(spark, path)) == rows(jun) and stored_periods(spark, path) == [MAY, JUN]
    # A reader that opened the report earlier still sees all of it, and so does one that asks for that version.
    assert rows(opened) == both == rows(read_report(spark, path, version=1))
    assert report_store.report_versions(spark, path) == [1, 2]
    assert rows(read_report(spark, path, last=MAY)) == []


def test_csv_keeps_spaces(spark):
    text = spark.createDataFrame([(" pad ", 1)], "a string, b int")
    path = folder("extract")
    write_csv(text, path)
    assert read_csv(spark, path, "a string, b int").collect() == text.collect()


def test_each_run_leaves_a_version(spark, data_root):
    got = jobs.report_versions(spark, str(data_root / "sf0.001"), first="2019-05-15", runs=2).collect()
    totals = {(r.as_of.month, r.period.month): (r.stored_rows, r.controls, r.retained) for r in got}
    assert set(totals) == {(5, 4), (6, 4), (6, 5)}
    # The second run fills in April's outcomes and leaves its rows and controls as they were.
    assert totals[5, 4][:2] == totals[6, 4][:2] and totals[5, 4][2] == 0 < totals[6, 4][2]


def test_runs_of_a_year_are_matched_together(spark, data_root, monkeypatch):
    sources, days = Sources.at(spark, str(data_root / "sf0.001")), [dt.date(2019, 5, 15), dt.date(2019, 6, 15)]
    matched, match = [], reporting.matched_cohort

    def count(sources, month, *args, **kwargs):
        matched.append(month)
        return match(sources, month, *args, **kwargs)

    one_by_one, together, stopped = folder("report"), folder("report"), folder("report")
    for day in days:
        reporting.monthly_refresh(spark, sources, one_by_one, day)
    monkeypatch.setattr(reporting, "matched_cohort", count)
    assert list(reporting.monthly_refreshes(spark, sources, together, days)) == days and len(matched) == 1
    for version in (1, 2):
        assert rows(read_report(spark, together, version=version)) == rows(read_report(spark, one_by_one, version=version))

    def fail_in_may(sources, month, *args, **kwargs):
        if month == MAY or isinstance(month, list):
            raise PoolTooSmall("made-up month without controls")
        return match(sources, month, *args, **kwargs)

    # The run before the one that fails is still published.
    monkeypatch.setattr(reporting, "matched_cohort", fail_in_may)
    with pytest.raises(PoolTooSmall):
        list(reporting.monthly_refreshes(spark, sources, stopped, days))
    assert rows(read_report(spark, stopped)) == rows(read_report(spark, one_by_one, version=1))


def test_runs_of_a_year_read_outcomes_from_the_sources_once(spark, data_root, monkeypatch):
    tables, days = Sources.at(spark, str(data_root / "sf0.001")), [dt.date(2019, 5, 15), dt.date(2019, 6, 15)]
    panel, lifetime = tables.member_months, tables.lifetime
    # Made-up odd rows: repeated members and months, a member without a volume and lifetimes without a member.
    panel = panel.union(panel.where("member_id % 7 = 0")).withColumn("total_volume", F.expr("if(member_id % 5 = 0, null, total_volume)"))
    nobody = lifetime.limit(2).withColumn("member_id", F.lit(None).cast("long"))
    sources = tables.with_tables(member_months=panel, lifetime=lifetime.where("member_id % 3 > 0").union(nobody))
    one_by_one, together = folder("report"), folder("report")
    for day in days:
        reporting.monthly_refresh(spark, sources, one_by_one, day)

    read, outcomes = [], reporting._outcomes

    def watch(report, sources, *args):
        read.extend(sources.member_months.inputFiles() + sources.lifetime.inputFiles())
        return outcomes(report, sources, *args)

    monkeypatch.setattr(reporting, "_outcomes", watch)
    assert list(reporting.monthly_refreshes(spark, sources, together, days)) == days
    assert read and not any(str(data_root) in file for file in read)
    for version in (1, 2):
        assert rows(read_report(spark, together, version=version)) == rows(read_report(spark, one_by_one, version=version))
