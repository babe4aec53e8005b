"""The cohort table against independent SQL, and its edge cases on made-up rows."""

from __future__ import annotations

import datetime as dt
import pytest

from cohortmatch.operators.cohort import REPORT_COLUMNS, CohortSpec, build_cohort, conform_report, eligible_signups
from cohortmatch.plans.sql import reference_sql
from cohortmatch.sources.catalog import SchemaMismatch, Sources
from conftest import duck


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_build_cohort_equals_sql(spark, data_root, folder):
    path = data_root / folder
    got = build_cohort(Sources.at(spark, str(path)), "2019-05-01")
    expected = duck(path).sql(reference_sql("month_cohort"))
    assert got.columns == list(REPORT_COLUMNS) == expected.columns
    assert rows(got) == sorted(tuple(r) for r in expected.fetchall())


def test_build_cohort_on_odd_rows_equals_sql(spark, data_root):
    odd = data_root / "odd"
    got = build_cohort(Sources.at(spark, str(odd)), "2019-05-01")
    expected = duck(odd).sql(reference_sql("month_cohort")).fetchall()
    assert rows(got) == sorted(tuple(r) for r in expected)


def test_many_months_equal_single_months(spark, data_root):
    sources = Sources.at(spark, str(data_root / "sf0.01"))
    months = [dt.date(2019, 4, 1), dt.date(2019, 5, 1)]
    together = rows(build_cohort(sources, months))
    apart = sorted(rows(build_cohort(sources, months[0])) + rows(build_cohort(sources, months[1])))
    assert together == apart


# Made-up tables for edge cases: a tiny world with one month.
MONTH = dt.date(2019, 5, 1)
END = dt.date(2019, 5, 31)


def tiny_sources(spark, panel, snapshots=(), awards=(), lines=(), members=()):
    tables = {
        "member_months": spark.createDataFrame(
            panel, "period date, member_id bigint, total_volume double, is_new int, title_code int, "
                   "intent int, country_code int, is_active int"),
        "titles": spark.createDataFrame(
            [(60 + r, r) for r in range(0, 16)] + [(55, 1)], "title_code int, title_rank int"),
        "periods": spark.createDataFrame([(MONTH,)], "period_start date"),
        "program_snapshots": spark.createDataFrame(
            list(snapshots), "account_id bigint, member_id bigint, account_created date, last_login date, "
                             "tasks_started bigint, tasks_completed bigint, badges_received bigint, "
                             "snapshot_date date"),
        "countries": spark.createDataFrame([(1, "A", "R1")], "country_code int, country_name string, "
                                                              "region_name string"),
        "badge_awards": spark.createDataFrame(list(awards), "account_id string, badge_id bigint, "
                                                             "awarded_on date"),
        "badges": spark.createDataFrame([(18320, "Graduate")], "badge_id bigint, badge_title string"),
        "order_lines": spark.createDataFrame(
            list(lines), "order_id bigint, buyer_id bigint, period date, unit_volume double, "
                         "quantity bigint, on_order int, loaded_at timestamp"),
        "members": spark.createDataFrame([(*m, MONTH) for m in members], "member_id bigint, sponsor_id bigint, signup_date date"),
    }
    return Sources(spark, tables=tables)


def test_title_bands_and_exclusions(spark):
    panel = [(MONTH, 10 + r, 0.0, 1, 60 + r, 0, 1, 0) for r in (5, 6, 7, 8, 9, 14, 15)]
    panel += [
        (MONTH, 1, 0.0, 1, None, 0, 1, 0),     # null title: out
        (MONTH, 2, 0.0, 1, 55, 0, 1, 0),       # preferred customer: out
        (MONTH, 3, 0.0, 1, 99, 0, 1, 0),       # title unknown to titles: out
        (MONTH, 4, 0.0, 0, 66, 0, 1, 0),       # not new: out
        (MONTH, 5, 0.0, 1, 66, 0, 3, 0),       # other country: out
        (MONTH, 6, 0.0, 1, 66, 0, 2, 0),       # allowed country missing from countries: kept
    ]
    sources = tiny_sources(spark, panel)
    got = {r.member_id: (r.title_band, r.country_code, r.country_name)
           for r in build_cohort(sources, MONTH, spec=CohortSpec(countries=(1, 2))).collect()}
    assert {k: v[0] for k, v in got.items() if k >= 10} == {
        15: "Unknown", 16: "BA", 17: "QBR/BR", 18: "QBR/BR", 19: "BP+", 24: "BP+", 25: "Unknown"}
    assert got[6] == ("BA", None, None)
    assert not {1, 2, 3, 4, 5} & set(got)


def test_snapshot_badges_orders_and_recruits(spark):
    panel = [
        (MONTH, 1, 0.0, 1, 66, 1, 1, 1),
        (MONTH, 2, 0.0, 1, 66, 0, 1, 0),
        (MONTH, 3, 0.0, 1, 66, 0, 1, 0),
        (MONTH, 4, 0.0, 1, 66, 0, 1, 0),
        # recruits of member 1: active new with a null title in another country counts in
        # recruits only; an inactive one counts nowhere
        (MONTH, 7, 5.0, 1, None, 0, 9, 1),
        (MONTH, 8, 0.0, 1, 67, 0, 1, 0),
    ]
    snaps = [
        (100, 1, MONTH, END, 3, 7, 1, END),
        (200, 2, MONTH, END, 3, None, 1, END),
        (300, 3, MONTH, END, 3, 1, 1, dt.date(2019, 5, 30)),   # day before month end only
    ]
    awards = [
        ("100", 18320, MONTH), ("100", 18320, END),            # awarded twice: two rows
        ("200", 18320, dt.date(2019, 6, 1)),                   # one day late
        (" 200", 18320, MONTH),                                # padded text: no match
    ]
    ts = dt.datetime(2019, 5, 10)
    lines = [
        (1, 1, MONTH, 1.25, 1, 1, ts), (2, 1, MONTH, 1.25, 1, 1, ts),   # two orders of 1.25
        (3, 1, MONTH, 4.0, 2, 0, ts),                                   # not counted
    ]
    members = [(7, 1), (8, 1)]
    sources = tiny_sources(spark, panel, snaps, awards, lines, members)
    got = [r.asDict() for r in build_cohort(sources, MONTH).orderBy("member_id").collect()]
    one = [r for r in got if r["member_id"] == 1]
    assert len(one) == 2
    assert all(r["enrolled"] == 1 and r["graduated"] == 1 and r["tasks_7"] == 1 for r in one)
    assert one[0]["order_count"] == 2 and one[0]["volume"] == 3.0
    assert one[0]["recruits"] == 1 and one[0]["ranked_recruits"] == 0
    two = [r for r in got if r["member_id"] == 2][0]
    assert (two["enrolled"], two["graduated"], two["tasks_7"], two["tasks_1"]) == (1, 0, 0, 0)
    three = [r for r in got if r["member_id"] == 3][0]
    assert three["enrolled"] == 0 and three["account_id"] is None
    four = [r for r in got if r["member_id"] == 4][0]
    assert (four["order_count"], four["volume"], four["recruits"], four["ranked_recruits"]) == (0, 0.0, 0, 0)


def test_schema_checked_before_reading(spark):
    bad = spark.createDataFrame([(1,)], "member_id string")
    sources = Sources(spark, tables={"members": bad})
    with pytest.raises(SchemaMismatch):
        sources.check("members")


def test_conform_rejects_missing_columns(spark, data_root):
    cohort = build_cohort(Sources.at(spark, str(data_root / "sf0.001")), "2019-05-01")
    with pytest.raises(ValueError):
        conform_report(cohort.drop("volume"))
    assert conform_report(cohort.withColumn("arm", cohort.member_id)).columns == list(REPORT_COLUMNS)


def test_eligible_signups_keep_repeats(spark):
    panel = [(MONTH, 1, 0.0, 1, 66, 0, 1, 0)] * 2
    assert eligible_signups(tiny_sources(spark, panel), MONTH).count() == 2
