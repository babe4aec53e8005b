"""Parameterised SQL over the source tables for a date window.

Analysts who keep a query as SQL text run it here against the same tables the
jobs read.  Dates are passed as typed parameters (the named markers
``:start`` and ``:end``, plus any others given), never spliced into the text,
so a date can neither be misquoted nor change what the query means.  Spark
parses and plans the text like any other query, so filters on the markers
still reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from cohortmatch.functions.dates import as_date
from cohortmatch.sources.catalog import TABLE_COLUMNS, Sources


def register_views(sources: Sources, names: Iterable[str] | None = None) -> list[str]:
    """Register each named table (all catalogue tables by default) as a session view."""
    registered = []
    for name in names or TABLE_COLUMNS:
        sources.table(name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def query_window(sources: Sources, text: str, start: str | dt.date, end: str | dt.date,
                 **params) -> DataFrame:
    """Run ``text`` with ``:start`` and ``:end`` bound to dates.

    Every catalogue table is visible under its own name.  Extra keyword
    arguments bind further named markers; date-like text stays text unless it
    is passed as a ``datetime.date``.
    """
    register_views(sources)
    args = {"start": as_date(start), "end": as_date(end), **params}
    return sources.spark.sql(text, args=args)
