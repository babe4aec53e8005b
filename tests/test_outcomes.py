"""Outcome lookups and backfills on made-up report and panel rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from cohortmatch.operators.outcomes import (
    backfill_lifetime,
    backfill_next_volume,
    backfill_retention,
    next_month_volume,
)

MAY, JUN, JUL, AUG = (dt.date(2019, m, 1) for m in (5, 6, 7, 8))
PANEL = "period date, member_id bigint, total_volume double"
REPORT = ("period date, member_id bigint, next_volume double, retained int, lifetime_value double, "
          "lifetime_recruits bigint, lifetime_intents bigint")


def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL)


def test_next_month_volume_exact_month_only(spark):
    rows = [
        (MAY, 1, 5.0), (JUN, 1, 0.4),        # rounds to 0
        (MAY, 2, 5.0), (JUN, 2, 0.5),        # rounds half away from zero to 1
        (MAY, 3, 5.0), (JUL, 3, 9.0),        # no June row: null, July does not stand in
        (MAY, 4, 5.0), (JUN, 4, None),       # null volume: null
        (MAY, 5, 1.0), (JUN, 5, -2.5), (JUN, 5, -2.5),   # identical repeats count once
    ]
    got = {(r.member_id, r.period): r.next_volume for r in next_month_volume(panel(spark, rows)).collect()}
    assert got[(1, MAY)] == 0.0 and got[(2, MAY)] == 1.0
    assert got[(3, MAY)] is None and got[(4, MAY)] is None
    assert got[(5, MAY)] == -3.0


def test_differing_repeats_fail(spark):
    rows = [(MAY, 1, 5.0), (JUN, 1, 1.0), (JUN, 1, 2.0)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        next_month_volume(panel(spark, rows), MAY).collect()


def report(spark, rows):
    return spark.createDataFrame(rows, REPORT)


def test_backfill_range_and_retention_never_reset(spark):
    base = [
        (MAY, 1, 0.0, 0, 0.0, 0, 0),
        (MAY, 2, 7.0, 1, 0.0, 0, 0),     # already retained; volume later corrected to 0
        (JUN, 1, 0.0, 0, 0.0, 0, 0),     # outside the range: untouched
    ]
    rows = [(JUN, 1, 3.0), (JUN, 2, 0.0), (JUL, 1, 4.0)]
    filled = backfill_next_volume(report(spark, base), panel(spark, rows), MAY, MAY)
    out = backfill_retention(filled, MAY, MAY)
    got = {(r.period, r.member_id): (r.next_volume, r.retained, r._changed) for r in out.collect()}
    assert got[(MAY, 1)] == (3.0, 1, True)
    assert got[(MAY, 2)] == (0.0, 1, True)
    assert got[(JUN, 1)] == (0.0, 0, False)


def test_lifetime_copied_with_nulls_and_absent_untouched(spark):
    base = [(MAY, 1, 0.0, 0, 0.0, 0, 0), (JUN, 1, 0.0, 0, 0.0, 0, 0), (MAY, 2, 0.0, 0, 5.0, 1, 1)]
    lifetime = spark.createDataFrame([(1, None, 3, None), (9, 1.0, 1, 1)],
                                     "member_id bigint, lifetime_value double, lifetime_recruits bigint, "
                                     "lifetime_intents bigint")
    out = backfill_lifetime(report(spark, base), lifetime).collect()
    got = {(r.period, r.member_id): (r.lifetime_value, r.lifetime_recruits, r.lifetime_intents)
           for r in out}
    assert got[(MAY, 1)] == (None, 3, None) and got[(JUN, 1)] == (None, 3, None)
    assert got[(MAY, 2)] == (5.0, 1, 1)


def test_two_lifetime_rows_fail(spark):
    base = [(MAY, 1, 0.0, 0, 0.0, 0, 0)]
    lifetime = spark.createDataFrame([(1, 1.0, 1, 1), (1, 2.0, 1, 1)],
                                     "member_id bigint, lifetime_value double, lifetime_recruits bigint, "
                                     "lifetime_intents bigint")
    with pytest.raises((PySparkException, Py4JJavaError)):
        backfill_lifetime(report(spark, base), lifetime).collect()
