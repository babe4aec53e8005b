"""Reference SQL (DuckDB dialect) for the jobs, used to test them.

Each ``<job>.sql`` file states what a job returns over the source tables
registered as views under their own names.  A ``{name}`` field stands for the
text of ``name.sql`` (so ``{month_cohort}`` nests the cohort query), and
``{month}``, ``{month_end}`` and ``{countries}`` are the job's parameters.  A
first line ``-- params: key=value; ...`` overrides the defaults for a file.
"""

from __future__ import annotations

import string
from pathlib import Path

FOLDER = Path(__file__).parent
#: Texts that only stand inside others.
PARTS = ("month_cohort",)
DEFAULTS = {"month": "2019-05-01", "month_end": "2019-05-31", "countries": "1, 2, 6, 13"}


def _own_params(text: str) -> dict[str, str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- params:"):
        return {}
    pairs = [p.split("=", 1) for p in first[len("-- params:"):].split(";") if "=" in p]
    return {k.strip(): v.strip() for k, v in pairs}


def reference_sql(name: str, **params: str) -> str:
    """The SQL text of ``name`` with nested queries and parameters filled in."""
    text = (FOLDER / f"{name}.sql").read_text()
    values = {**DEFAULTS, **_own_params(text), **params}
    fields = {f for _, f, _, _ in string.Formatter().parse(text) if f}
    nested = {f: reference_sql(f, **values) for f in fields if (FOLDER / f"{f}.sql").exists()}
    return text.format(**values, **nested)


def reference_names() -> list[str]:
    """The jobs whose result is stated in SQL."""
    return sorted(p.stem for p in FOLDER.glob("*.sql") if p.stem not in PARTS)
