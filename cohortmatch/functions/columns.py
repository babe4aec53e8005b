"""Column expressions shared by the cohort, matching and statistics jobs.

Each helper returns a Catalyst expression built from ``pyspark.sql.functions``
so it runs JVM-side under whole-stage codegen; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title rank bands of the cohort table: rank 6 is the first business rank.
RANK_BANDS: tuple[tuple[int, int, str], ...] = (
    (6, 6, "BA"),
    (7, 8, "QBR/BR"),
    (9, 14, "BP+"),
)
UNKNOWN_BAND = "Unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_zero(c: str | Column) -> Column:
    """Null becomes 0."""
    return F.coalesce(col(c), F.lit(0))


def round_half_away(c: str | Column, digits: int = 0) -> Column:
    """SQL rounding: halves go away from zero."""
    return F.round(col(c), digits)


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Banker's rounding: halves go to the even neighbour."""
    return F.bround(col(c), digits)


def rank_band(rank: str | Column, bands: Sequence[tuple[int, int, str]] = RANK_BANDS,
              default: str = UNKNOWN_BAND) -> Column:
    """Label a rank by the first band ``(low, high, label)`` holding it; else ``default``."""
    r = col(rank)
    expr = None
    for low, high, label in bands:
        cond = r.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def presence_flag(c: str | Column) -> Column:
    """1 when an outer join found a row (the column is not null), else 0."""
    return col(c).isNotNull().cast("int")


def equality_flag(c: str | Column, value) -> Column:
    """1 when the column equals ``value``; 0 otherwise, null included."""
    return F.when(col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def threshold_flag(c: str | Column, threshold) -> Column:
    """1 when the column is at least ``threshold``; 0 otherwise, null included."""
    return F.when(col(c) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def group_label(*flags: str | Column) -> Column:
    """Join integer flags with dots: ``'1.0'`` enrolled, ``'0.1'`` control, ``'0.0'`` rest.

    ``concat`` keeps a null flag null, so a row with a missing flag gets no label.
    """
    parts: list[Column] = []
    for i, f in enumerate(flags):
        if i:
            parts.append(F.lit("."))
        parts.append(col(f).cast("int").cast("string"))
    return F.concat(*parts)


def squared_distance(left: Iterable[str | Column], right: Iterable[str | Column]) -> Column:
    """Sum of ``(a - b) * (a - b)`` over features, in feature order, as doubles."""
    total = None
    for a, b in zip(left, right, strict=True):
        diff = col(a).cast("double") - col(b).cast("double")
        term = diff * diff
        total = term if total is None else total + term
    if total is None:
        raise ValueError("at least one feature is needed")
    return total


def null_safe_changed(new: str | Column, old: str | Column) -> Column:
    """True when two values differ, treating two nulls as equal."""
    return ~col(new).eqNullSafe(col(old))
