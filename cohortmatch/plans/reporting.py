"""Jobs that maintain the partitioned reporting table.

* :func:`store_matched_month` builds, matches and stores one cohort month.
* :func:`monthly_refresh` is the monthly run: store last month's cohort,
  then backfill the outcomes that have just matured (the month two back)
  and the lifetime values of every reported member.
* :func:`monthly_refreshes` makes several monthly runs in turn.
* :func:`backfill_report` rewrites a stored report with outcomes filled in.
* :func:`build_history` builds every month of a range at once, resuming at
  the months not yet written.

All of them compute the new table from the stored one, write the months that
change and then publish them together, so an error (a pool smaller than its
treated set, two lifetime rows for a member) leaves the table as it was, and a
run stopped midway can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.functions.dates import add_months_py, as_date, first_of_month, last_day_py, month_range
from cohortmatch.operators.cohort import SIX_COUNTRIES, CohortSpec, conform_report
from cohortmatch.operators.matching import InvalidMatchInput, PoolTooSmall
from cohortmatch.operators.outcomes import (
    CHANGED,
    backfill_lifetime,
    backfill_next_volume,
    backfill_retention,
)
from cohortmatch.plans.study import MatchedCohort, matched_cohort
from cohortmatch.session import stored
from cohortmatch.sources.catalog import Sources
from cohortmatch.sources.report_store import read_report, rewrite_changed, store_months, stored_periods


def store_matched_month(spark: SparkSession, sources: Sources, report_path: str, month,
                        variant: str = "volume", spec: CohortSpec = CohortSpec(),
                        mode: str = "replace") -> MatchedCohort:
    """Build and match ``month`` (one or many), flag its controls and store it in the report."""
    months = [as_date(m) for m in (month if isinstance(month, (list, tuple)) else [month])]
    mc = matched_cohort(sources, months, variant, spec)
    store_months(spark, conform_report(mc.flagged()), report_path, mode, months)
    return mc


def _outcomes(report: DataFrame, sources: Sources, start, end) -> DataFrame:
    """Next-month volume and retention for [start, end], then lifetime values everywhere."""
    updated = backfill_next_volume(report, sources.member_months, start, end)
    updated = backfill_retention(updated, start, end)
    return backfill_lifetime(updated, sources.lifetime)


def backfill_report(spark: SparkSession, sources: Sources, report_path: str, start, end) -> list:
    """Fill next-month volume and retention for months in [start, end] and lifetime
    values for all rows of the stored report; rewrite only partitions that change."""
    report = read_report(spark, report_path).withColumn(CHANGED, F.lit(False))
    return rewrite_changed(spark, _outcomes(report, sources, start, end), report_path)


def monthly_refresh(spark: SparkSession, sources: Sources, report_path: str,
                    as_of: dt.date | str | None = None,
                    spec: CohortSpec = CohortSpec(countries=SIX_COUNTRIES)) -> dict:
    """The monthly run for ``as_of`` (default: today, resolved once).

    Month M (the month before ``as_of``) is built with its month-end snapshot,
    matched on volume and replaces any stored rows of M; outcomes of M2 (two
    months before ``as_of``) are backfilled, and lifetime values are copied
    onto all rows.  Rerunning the same ``as_of`` gives the same table.
    """
    as_of = as_date(as_of) if as_of is not None else dt.date.today()
    month = reported_month(as_of)
    mc = matched_cohort(sources, month, "volume", spec, snapshot_day=last_day_py(month))
    return _store_run(spark, sources, report_path, as_of, conform_report(mc.flagged())) | {"rounds": mc.rounds}


def reported_month(as_of: dt.date) -> dt.date:
    """The cohort month of the monthly run on a day: the month before it."""
    return add_months_py(first_of_month(as_of), -1)


def _store_run(spark: SparkSession, sources: Sources, report_path: str, as_of: dt.date, cohort: DataFrame) -> dict:
    """Store a run's matched cohort and backfill what has matured, as one new version."""
    month, matured = reported_month(as_of), add_months_py(first_of_month(as_of), -2)
    fresh = cohort.withColumn(CHANGED, F.lit(True))
    kept = read_report(spark, report_path).where(F.col("period") != F.lit(month)) \
        .withColumn(CHANGED, F.lit(False))
    combined = kept.unionByName(fresh)
    written = rewrite_changed(spark, _outcomes(combined, sources, matured, matured), report_path,
                              always=[month])
    return {"month": month, "backfilled": matured, "written": written}


def monthly_refreshes(spark: SparkSession, sources: Sources, report_path: str, days: Sequence[dt.date],
                      spec: CohortSpec = CohortSpec(countries=SIX_COUNTRIES)) -> Iterator[dt.date]:
    """The monthly runs for several days in turn; yields each day once its version is published.

    A cohort and its match depend on the sources alone, so those of all runs are
    made in one set of distributed jobs, and the rows that outcomes are looked up in
    are picked from the sources once for all runs.  If a month can't be matched, the
    runs are made one by one, so those before it are still published.
    """
    months = sorted({reported_month(day) for day in days})
    try:
        cohorts = stored(conform_report(matched_cohort(sources, months, "volume", spec).flagged()), "cohorts") if months else None
    except (PoolTooSmall, InvalidMatchInput):
        cohorts = None
    outcomes = _outcome_rows(spark, sources, report_path, cohorts, months) if cohorts is not None else sources
    for day in days:
        if cohorts is None:
            monthly_refresh(spark, sources, report_path, day, spec)
        else:
            _store_run(spark, outcomes, report_path, day, cohorts.where(F.col("period") == F.lit(reported_month(day))))
        yield day


def _outcome_rows(spark: SparkSession, sources: Sources, report_path: str, cohorts: DataFrame, months: Sequence[dt.date]) -> Sources:
    """The sources with only those panel and lifetime rows that runs storing ``months`` look up for reported members.

    A run fills in the volumes of the month that it stores for the cohort before it.
    """
    keys = ["member_id", "period"]
    reported = read_report(spark, report_path).select(*keys).union(cohorts.select(*keys))
    following = reported.select("member_id", F.add_months("period", 1).alias("period"))
    panel = sources.member_months.where(F.col("period").isin(months)).join(following, keys, "left_semi")
    lifetime = sources.lifetime.join(reported, "member_id", "left_semi")
    return sources.with_tables(member_months=stored(panel, "next-months"), lifetime=stored(lifetime, "lifetimes"))


def build_history(spark: SparkSession, sources: Sources, report_path: str, first, last,
                  spec: CohortSpec = CohortSpec()) -> dict:
    """Build, match (each month on its own) and backfill every month of [first, last].

    Months already stored are not built and matched again, so a restart resumes
    at the first month not yet written, but their outcomes are backfilled like
    those of new months.  All new months are built and matched in one set of
    distributed jobs.
    """
    months = month_range(first, last)
    done = set(stored_periods(spark, report_path))
    todo = [m for m in months if m not in done]
    rows, rounds = report_months(spark, report_path, months[0], months[-1]).withColumn(CHANGED, F.lit(False)), 0
    if todo:
        mc = matched_cohort(sources, todo, "volume", spec)
        rows = rows.unionByName(conform_report(mc.flagged()).withColumn(CHANGED, F.lit(True)))
        rounds = mc.rounds
    written = rewrite_changed(spark, _outcomes(rows, sources, months[0], months[-1]), report_path, always=todo)
    return {"written": written, "rounds": rounds}


def report_months(spark: SparkSession, report_path: str, first=None, last=None) -> DataFrame:
    """Stored report rows, optionally of months in [first, last]."""
    return read_report(spark, report_path, first, last)
