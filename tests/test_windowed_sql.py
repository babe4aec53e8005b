"""SQL text with typed date parameters returns what the DataFrame jobs return."""

from __future__ import annotations

import datetime as dt

from cohortmatch.operators.cohort import badge_earners
from cohortmatch.sources.catalog import Sources
from cohortmatch.sources.windowed_sql import query_window


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_badge_window_in_sql_equals_job(spark, data_root):
    sources = Sources.at(spark, str(data_root / "odd"))
    text = """
        SELECT a.account_id, a.badge_id, b.badge_title, a.awarded_on
        FROM badge_awards a JOIN badges b ON a.badge_id = b.badge_id
        WHERE a.badge_id = :badge AND a.awarded_on BETWEEN :start AND :end
    """
    got = query_window(sources, text, "2019-05-01", "2019-05-31", badge=18320)
    expected = badge_earners(sources, "2019-05-01", "2019-05-31", 18320)
    assert rows(got) == rows(expected)


def test_window_bounds_are_dates_and_inclusive(spark, data_root):
    sources = Sources.at(spark, str(data_root / "sf0.001"))
    got = query_window(
        sources,
        "SELECT min(period) AS lo, max(period) AS hi, count(*) AS n FROM member_months "
        "WHERE period BETWEEN :start AND :end",
        dt.date(2019, 4, 1), "2019-05-01",
    ).first()
    assert got["lo"] == dt.date(2019, 4, 1)
    assert got["hi"] == dt.date(2019, 5, 1)
    panel = sources.member_months
    assert got["n"] == panel.where(panel.period.between(dt.date(2019, 4, 1), dt.date(2019, 5, 1))).count()
