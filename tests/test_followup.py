"""Follow-up studies agree with each other and with the single-month jobs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortmatch.operators.propensity import SeparableData, fit_propensity
from cohortmatch.plans import comparisons, followup, jobs

MONTH = "2019-05-01"


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.001")


def test_first_month_of_the_curves_is_the_comparison(spark, source):
    curves = jobs.outcome_curves(spark, source, MONTH, MONTH).collect()
    after = defaultdict(set)
    for r in curves:
        after[r.group].add((r.months_after, r.members))
        assert r.retention_rate == r.retained / r.members
    first = {r.group: (r.members, round(r.retention_rate, 9)) for r in curves if r.months_after == 1}
    assert first == {r.group: (r.members, round(r.retention_rate, 9)) for r in jobs.cohort_volume_comparison(spark, source).collect()}
    # The panel ends in December, and months without any buyer keep their row.
    assert all(months == {(m, n) for m in range(1, 8)} for months in after.values() for n in {n for _, n in months})


def test_every_level_adds_up(spark):
    # Made-up report rows: member 2 is repeated and member 3 lives in an unknown country.
    may = dt.date(2019, 5, 1)
    rows = [(may, 1, "North", "BA", 1, 0, 1, 10.0, 5.0), (may, 2, "North", "BP+", 0, 1, 0, 4.0, None), (may, 2, "North", "BP+", 0, 1, 0, 4.0, None),
            (may, 3, None, "BA", 0, 0, 0, None, None)]
    report = spark.createDataFrame(rows, "period date, member_id long, region_name string, title_band string, enrolled int, is_control int, "
                                         "retained int, volume double, next_volume double")
    totals = followup.signup_totals(report).collect()
    levels = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for r in totals:
        levels[r.totals_over] = [a + b for a, b in zip(levels[r.totals_over], (r.signups, r.retained, r.volume, r.next_volume))]
    assert len(levels) == 8 and all(v == [3, 1, 14.0, 5.0] for v in levels.values())
    regions = {(r.region_name, r.signups) for r in totals if r.totals_over == "title_band,group"}
    assert regions == {("North", 2), (None, 1)}


def test_equal_propensities_give_the_plain_mean(spark):
    rows = [(1, 0.5, 8.0), (1, 0.5, None), (0, 0.5, 2.0), (0, 0.5, 4.0), (0, 0.5, None)]
    row = comparisons.weighted_effect(spark.createDataFrame(rows, "enrolled int, propensity double, sales double"), ["sales"]).first()
    assert tuple(row) == ("sales", 1, 2, 8.0, 3.0, 5.0)


def test_partly_separable_members_fail_and_constant_features_do_not(spark):
    # Nobody with a recruit stayed out, though the two groups overlap without recruits.
    schema = "member_id long, enrolled int, volume double, recruits long, intent int"
    rows = [(i, i % 2, float(i % 7), 0, 0) for i in range(40)] + [(i, 1, float(i % 7), 1, 0) for i in range(40, 50)]
    with pytest.raises(SeparableData):
        fit_propensity(spark.createDataFrame(rows, schema))
    fitted = fit_propensity(spark.createDataFrame(rows[:40], schema))
    assert fitted.agg(F.avg("propensity")).first()[0] == pytest.approx(0.5)
    level = fit_propensity(spark.createDataFrame([(i, i % 2, 1.0, 0, 0) for i in range(10)], schema))
    assert {r.propensity for r in level.collect()} == {0.5}


def test_comparison_lists_each_matching(spark, source):
    rows = {r.method: r for r in jobs.matching_comparison(spark, source).collect()}
    assert list(rows) == ["volume", "raw_covariates", "scaled_covariates", "strict"]
    same = [rows[m] for m in ("volume", "raw_covariates", "scaled_covariates")]
    assert len({(r.pairs, r.treated_retention, r.treated_next_volume) for r in same}) == 1
    differences = [abs(r.difference) for r in jobs.pair_differences(spark, source).collect()]
    assert rows["volume"].pairs == len(differences)
    assert rows["volume"].volume_gap == pytest.approx(sum(differences) / len(differences))


@pytest.fixture(scope="module")
def small(spark):
    """Made-up sources: titles of ranks 2 to 15, a panel from January to April, and program snapshots."""
    months = {i: dt.date(2019, i, 1) for i in range(1, 5)}
    panel = [(1, 1, 10, 5.0), (1, 2, 30, 7.0), (1, 2, 30, 7.0), (1, 4, 10, 20.0), (2, 1, 20, 4.0), (2, 3, None, 6.0), (2, 4, 99, None),
             (3, 1, 20, 2.0), (3, 3, 40, 8.0), (4, 1, 10, 1.0)]
    frames = {
        "member_months": spark.createDataFrame([(m, months[p], t, v) for m, p, t, v in panel], "member_id long, period date, title_code int, total_volume double"),
        "titles": spark.createDataFrame([(10, 2), (20, 6), (30, 9), (40, 15)], "title_code int, title_rank int"),
        "program_snapshots": spark.createDataFrame([(1, dt.date(2019, 3, 31)), (1, dt.date(2019, 4, 30)), (4, dt.date(2019, 1, 31)), (None, dt.date(2019, 1, 31))],
                                                   "member_id long, snapshot_date date")}
    return SimpleNamespace(**frames), months


def test_ranks_count_from_the_month_they_are_reached(spark, small):
    sources, months = small
    members = spark.createDataFrame([(months[1], m, "a" if m < 3 else "b") for m in (1, 2, 3, 4)], "period date, member_id long, group string")
    got = {(r.group, r.months_after): tuple(r)[3:] for r in followup.rank_advancement(members, sources).collect()}
    assert got == {("a", 0): (2, 0, 1, 0, 0), **{("a", n): (2, 1, 2, 1, 1) for n in (1, 2, 3)},
                   **{("b", n): (2, 0, 1, 0, 0) for n in (0, 1)}, **{("b", n): (2, 1, 1, 0, 0) for n in (2, 3)}}


def test_late_joiners_are_compared_from_the_month_before_joining(spark, small):
    sources, months = small
    members = spark.createDataFrame([(months[1], m) for m in (1, 2, 3, 4, 5)], "period date, member_id long")
    rows = followup.late_joiner_effect(members, sources).collect()
    # Member 1 joins in March; 2, 3 and 5 never do; 4 joined at once and is left out.
    assert {(r.joined, r.joiners, r.others) for r in rows} == {(months[3], 1, 3)}
    assert {r.month.month: (r.joiner_change, r.other_change) for r in rows} == {1: (-2.0, 2.0), 2: (0.0, 0.0), 3: (-7.0, pytest.approx(14 / 3)), 4: (13.0, 0.0)}
