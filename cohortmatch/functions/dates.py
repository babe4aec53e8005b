"""Calendar helpers for commission months (a month is its first day)."""

from __future__ import annotations

import datetime as dt


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """A Python date from an ISO text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def first_of_month(value: str | dt.date) -> dt.date:
    d = as_date(value)
    return d.replace(day=1)


def add_months_py(value: str | dt.date, months: int) -> dt.date:
    """Calendar month arithmetic on the first of a month (driver-side parameter math)."""
    d = first_of_month(value)
    index = d.year * 12 + (d.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def last_day_py(value: str | dt.date) -> dt.date:
    """Last calendar day of the month holding ``value``."""
    return add_months_py(value, 1) - dt.timedelta(days=1)


def month_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """First days of every month from ``first`` to ``last`` inclusive."""
    start, end = first_of_month(first), first_of_month(last)
    months = []
    while start <= end:
        months.append(start)
        start = add_months_py(start, 1)
    return months
