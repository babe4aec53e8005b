"""Outcome lookups and backfills of the reporting table.

Each backfill is a pure function from a report DataFrame to a new one, built
from joins; a correlated ``UPDATE ... SET x = (SELECT ...)`` becomes a left
join to a pre-aggregated lookup.  A lookup key with several differing rows
fails the job the way a scalar subquery returning many rows does, through
``raise_error`` evaluated only for keys that are actually looked up.

Every backfill also sets ``_changed`` so the caller rewrites only the
partitions that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmatch.functions.columns import null_safe_changed, round_half_away
from cohortmatch.functions.dates import add_months_py, as_date

LIFETIME_COLUMNS = ("lifetime_value", "lifetime_recruits", "lifetime_intents")
CHANGED = "_changed"


def _mark(df: DataFrame, changed: Column) -> DataFrame:
    prior = F.col(CHANGED) if CHANGED in df.columns else F.lit(False)
    return df.withColumn(CHANGED, prior | F.coalesce(changed, F.lit(False)))


def panel_value_lookup(panel: DataFrame, value_col: str = "total_volume") -> DataFrame:
    """One row per (member_id, period) of the panel with its single value.

    Identical repeated rows count once.  ``_conflict`` is true when the rows
    of one key disagree, which fails any job that looks the key up.
    """
    v = F.col(value_col)
    return panel.groupBy("member_id", "period").agg(
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
        F.count(v).alias("_n_values"),
        F.count(F.lit(1)).alias("_n_rows"),
    ).select(
        F.col("member_id").alias("_lookup_member"),
        F.col("period").alias("_lookup_period"),
        F.col("_lo").alias("_value"),
        ((F.col("_lo") != F.col("_hi"))
         | ((F.col("_n_values") > 0) & (F.col("_n_values") < F.col("_n_rows")))).alias("_conflict"),
    )


def next_period_value(df: DataFrame, panel: DataFrame, value_col: str = "total_volume",
                      months: int = 1, output: str = "next_value",
                      only: Column | None = None) -> DataFrame:
    """Add the same member's panel value exactly ``months`` calendar months later.

    A later month never stands in for a missing one (this is an exact-key
    lookup, not ``lead``).  Null when there is no such row.  With ``only``,
    rows of ``df`` failing that predicate are not looked up (their value is null).

    The panel is first reduced to the wanted (member, month) keys with a
    semi-join, so only those rows are aggregated: a small key set is
    broadcast and filters the panel where it is read, and a large one shares
    the semi-join's partitioning with the aggregation that follows.
    """
    keys = df if only is None else df.where(only)
    wanted = keys.select("member_id", F.add_months(F.col("period"), months).alias("period"))
    lookup = panel_value_lookup(panel.join(wanted, ["member_id", "period"], "left_semi"), value_col)
    joined = df.join(
        lookup,
        (F.col("member_id") == F.col("_lookup_member"))
        & (F.add_months(F.col("period"), months) == F.col("_lookup_period")),
        "left",
    ).drop("_lookup_member")
    value = F.when(
        F.col("_conflict"),
        F.raise_error(F.lit("several differing panel rows for one member and month")),
    ).otherwise(F.col("_value"))
    return joined.withColumn(output, value.cast("double")).drop("_lookup_period", "_value", "_conflict")


def next_month_volume(panel: DataFrame, month=None) -> DataFrame:
    """Per distinct (member_id, period): next month's total volume, rounded half away from zero."""
    keys = panel.select("member_id", "period")
    if month is not None:
        keys = keys.where(F.col("period") == F.lit(as_date(month)))
    keys = keys.distinct()
    looked = next_period_value(keys, panel, output="_next")
    return looked.select("member_id", "period", round_half_away("_next", 0).alias("next_volume"))


def _in_range(start, end) -> Column:
    return F.col("period").between(F.lit(as_date(start)), F.lit(as_date(end)))


def backfill_next_volume(report: DataFrame, panel: DataFrame, start, end) -> DataFrame:
    """Next-month volume for report rows with period in [start, end]; null when absent."""
    columns = [c for c in report.columns if c != CHANGED]
    # Only the months after the range can be looked up; saying so lets the
    # filter reach the panel's scan instead of arriving through the join.
    following = panel.where(F.col("period").between(
        F.lit(add_months_py(start, 1)), F.lit(add_months_py(end, 1))
    ))
    looked = next_period_value(report, following, output="_next", only=_in_range(start, end))
    new = F.when(_in_range(start, end), round_half_away("_next", 0).cast("double")).otherwise(
        F.col("next_volume")
    )
    out = _mark(looked, null_safe_changed(new, F.col("next_volume")))
    return out.withColumn("next_volume", new).select(*columns, CHANGED)


def backfill_retention(report: DataFrame, start, end) -> DataFrame:
    """Retained becomes 1 in [start, end] where next-month volume is positive; never reset."""
    new = F.when(_in_range(start, end) & (F.col("next_volume") > 0), F.lit(1)).otherwise(
        F.col("retained")
    ).cast("int")
    out = _mark(report, null_safe_changed(new, F.col("retained")))
    return out.withColumn("retained", new)


def lifetime_lookup_table(lifetime: DataFrame) -> DataFrame:
    """One row per lifetime member; ``_conflict`` marks members listed more than once."""
    return lifetime.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_lt_rows"),
        *[F.first(c, ignorenulls=False).alias(f"_lt_{c}") for c in LIFETIME_COLUMNS],
    )


def lifetime_values(df: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Add ``found`` and the three lifetime measures (null when not found).

    Two lifetime rows for a looked-up member fail the job.
    """
    table = lifetime_lookup_table(lifetime)
    joined = df.join(table, "member_id", "left")
    guard = F.when(
        F.col("_lt_rows") > 1,
        F.raise_error(F.lit("several lifetime rows for one member")),
    )
    out = joined.withColumn("found", F.col("_lt_rows").isNotNull())
    for c in LIFETIME_COLUMNS:
        out = out.withColumn(c, guard.otherwise(F.col(f"_lt_{c}")))
    return out.drop("_lt_rows", *[f"_lt_{c}" for c in LIFETIME_COLUMNS])


def backfill_lifetime(report: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Copy the lifetime measures, nulls included, onto every row of listed members.

    Rows of members absent from ``lifetime`` keep their values.
    """
    columns = [c for c in report.columns if c != CHANGED]
    table = lifetime_lookup_table(lifetime)
    joined = report.join(table, "member_id", "left")
    found = F.col("_lt_rows").isNotNull()
    guard = F.when(F.col("_lt_rows") > 1, F.raise_error(F.lit("several lifetime rows for one member")))
    changed = F.lit(False)
    updates = {}
    for c in LIFETIME_COLUMNS:
        dtype = dict(report.dtypes)[c]
        new = guard.otherwise(F.when(found, F.col(f"_lt_{c}")).otherwise(F.col(c))).cast(dtype)
        updates[c] = new
        changed = changed | null_safe_changed(new, F.col(c))
    out = _mark(joined, changed).withColumns(updates)
    return out.select(*columns, CHANGED)


def members_in_lifetime(report: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Report rows whose member has a lifetime record (rows are not multiplied)."""
    return report.join(lifetime.select("member_id"), "member_id", "left_semi")
