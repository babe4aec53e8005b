"""The monthly cohort table: one month's eligible new members with program,
order and recruit measures, plus zeroed outcome columns filled in later.

The whole table is one lazy plan.  Each source is filtered to the month before
it is joined, so filters and column pruning reach the Parquet scans; the four
dimensions are joined without hints, so Spark broadcasts them only while their
estimated size stays under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a sort-merge join beyond it.  Order lines are rolled up per order and
then per buyer and month before they meet the cohort: both aggregations
combine map-side, so the shuffles carry partial sums rather than lines, and a
buyer holding a large share of the lines (the house account) never lands in
one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmatch.functions.columns import (
    RANK_BANDS,
    equality_flag,
    fill_zero,
    presence_flag,
    rank_band,
    round_half_away,
    threshold_flag,
)
from cohortmatch.functions.dates import as_date, last_day_py
from cohortmatch.sources.catalog import Sources

# Countries of the standard four-country cohort and of the six-country monthly run.
DEFAULT_COUNTRIES: tuple[int, ...] = (1, 2, 6, 13)
SIX_COUNTRIES: tuple[int, ...] = (1, 2, 6, 13, 37, 38)
# Title code of preferred customers, who are never part of a cohort.
PREFERRED_CUSTOMER_TITLE = 55
# Badge awarded on program graduation.
GRADUATION_BADGE = 18320

# The 31 report columns in order, with their Spark types.
REPORT_SCHEMA: tuple[tuple[str, str], ...] = (
    ("period", "date"),
    ("member_id", "bigint"),
    ("country_code", "int"),
    ("country_name", "string"),
    ("region_name", "string"),
    ("is_active", "int"),
    ("is_new", "int"),
    ("title_rank", "int"),
    ("title_band", "string"),
    ("enrolled", "int"),
    ("intent", "int"),
    ("graduated", "int"),
    ("tasks_7", "int"),
    ("tasks_1", "int"),
    ("account_id", "bigint"),
    ("program_member_id", "bigint"),
    ("account_created", "date"),
    ("last_login", "date"),
    ("tasks_started", "bigint"),
    ("tasks_completed", "bigint"),
    ("badges_received", "bigint"),
    ("order_count", "bigint"),
    ("volume", "double"),
    ("recruits", "bigint"),
    ("ranked_recruits", "bigint"),
    ("is_control", "int"),
    ("retained", "int"),
    ("next_volume", "double"),
    ("lifetime_value", "double"),
    ("lifetime_recruits", "bigint"),
    ("lifetime_intents", "bigint"),
)
REPORT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in REPORT_SCHEMA)
REPORT_DDL = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_SCHEMA)

# Outcome placeholders written as zeros and backfilled once they mature.
OUTCOME_PLACEHOLDERS: tuple[tuple[str, str], ...] = (
    ("is_control", "int"),
    ("retained", "int"),
    ("next_volume", "double"),
    ("lifetime_value", "double"),
    ("lifetime_recruits", "bigint"),
    ("lifetime_intents", "bigint"),
)


@dataclass(frozen=True)
class CohortSpec:
    """The constants that define a cohort; presets differ only in these."""

    countries: tuple[int, ...] = DEFAULT_COUNTRIES
    excluded_title: int = PREFERRED_CUSTOMER_TITLE
    graduation_badge: int = GRADUATION_BADGE
    rank_bands: tuple[tuple[int, int, str], ...] = RANK_BANDS
    ranked_recruit_band: tuple[int, int] = (6, 14)
    task_thresholds: tuple[int, int] = (7, 1)


def _lit_date(value) -> Column:
    return F.lit(as_date(value))


def _months(month) -> list:
    if isinstance(month, (list, tuple, set, frozenset)):
        return sorted({as_date(m) for m in month})
    return [as_date(month)]


def _month_filter(month) -> Column:
    months = _months(month)
    if len(months) == 1:
        return F.col("period") == F.lit(months[0])
    return F.col("period").isin(months)


def eligible_signups(sources: Sources, month, spec: CohortSpec = CohortSpec()) -> DataFrame:
    """The month's new sign-ups in the spec's countries, with their title rank.

    ``month`` is one first-of-month date or a list of them.  Null titles, the
    excluded title and titles unknown to ``titles`` drop out; repeated panel
    rows stay repeated.  Only calendar months present in ``periods`` qualify.
    """
    panel = sources.member_months.where(
        _month_filter(month)
        & (F.col("is_new") == 1)
        & F.col("country_code").isin(list(spec.countries))
        & F.col("title_code").isNotNull()
        & (F.col("title_code") != spec.excluded_title)
    )
    titles = sources.titles.select("title_code", "title_rank")
    periods = sources.periods.select(F.col("period_start"))
    return (
        panel.join(titles, "title_code", "inner")
        .join(periods, F.col("period") == F.col("period_start"), "inner")
        .select(
            "period", "member_id", "total_volume", "is_new", "title_code",
            "intent", "country_code", "is_active", "title_rank",
        )
    )


def snapshot_at(sources: Sources, day) -> DataFrame:
    """Program progress as of exactly ``day``; no fallback to an earlier file."""
    return sources.program_snapshots.where(F.col("snapshot_date") == _lit_date(day)).select(
        "account_id", "member_id", "account_created", "last_login",
        "tasks_started", "tasks_completed", "badges_received",
    )


def badge_earners(sources: Sources, start, end, badge_id: int = GRADUATION_BADGE) -> DataFrame:
    """Awards of one badge with ``start <= awarded_on <= end``, one row per award.

    Awards are inner-joined to the badge list and are not de-duplicated.
    """
    awards = sources.badge_awards.where(
        (F.col("badge_id") == badge_id)
        & F.col("awarded_on").between(_lit_date(start), _lit_date(end))
    ).select("account_id", "badge_id", "awarded_on")
    badges = sources.badges.where(F.col("badge_id") == badge_id).select("badge_id", "badge_title")
    return awards.join(badges, "badge_id", "inner").select(
        "account_id", "badge_id", "badge_title", "awarded_on"
    )


def counted_lines(sources: Sources, month=None, buyers: DataFrame | None = None) -> DataFrame:
    """Order lines that count (``on_order`` 1), optionally of some months and buyers.

    ``buyers`` holds ``buyer_id`` (and optionally ``period``) keys; lines are
    semi-joined to it before any aggregation.
    """
    lines = sources.order_lines.where(F.col("on_order") == 1)
    if month is not None:
        lines = lines.where(_month_filter(month))
    if buyers is not None:
        keys = [c for c in ("buyer_id", "period") if c in buyers.columns]
        lines = lines.join(buyers.select(*keys), keys, "left_semi")
    return lines


def order_totals(lines: DataFrame, by_period: bool = True) -> DataFrame:
    """Volume of each order: sum of unit volume times quantity per buyer and order.

    A null ``order_id`` forms one group per buyer (and month); null products
    are skipped and an all-null group sums to null.
    """
    keys = ["buyer_id", "period", "order_id"] if by_period else ["buyer_id", "order_id"]
    return lines.groupBy(*keys).agg(
        F.sum(F.col("unit_volume") * F.col("quantity")).alias("order_volume")
    )


def buyer_rollup(totals: DataFrame, by_period: bool = True) -> DataFrame:
    """Per buyer: number of non-null orders and total volume rounded once after summing."""
    keys = ["buyer_id", "period"] if by_period else ["buyer_id"]
    return totals.groupBy(*keys).agg(
        F.count("order_id").alias("order_count"),
        round_half_away(F.sum("order_volume"), 0).alias("volume"),
    )


def monthly_order_rollup(sources: Sources, month=None, buyers: DataFrame | None = None) -> DataFrame:
    """Per buyer and month: order count and volume, from counted lines.

    Two aggregations, both with map-side partial aggregation, so a house
    account holding a large share of lines is combined before any shuffle.
    """
    lines = counted_lines(sources, month, buyers)
    return buyer_rollup(order_totals(lines)).select("buyer_id", "period", "order_count", "volume")


def recruit_rollup(sources: Sources, month, spec: CohortSpec = CohortSpec()) -> DataFrame:
    """Per sponsor and month: new active recruits, and those with a business rank.

    Recruits are not filtered by country or title.  The rollup aggregates
    partially before its shuffle, so one upline sponsoring members everywhere
    does not concentrate rows in a single task.
    """
    low, high = spec.ranked_recruit_band
    recruits = sources.member_months.where(
        _month_filter(month) & (F.col("is_new") == 1) & (F.col("is_active") == 1)
    ).select("member_id", "period", "title_code", "is_new")
    sponsors = sources.members.select("member_id", "sponsor_id")
    titles = sources.titles.select("title_code", "title_rank")
    return (
        sponsors.join(recruits, "member_id", "inner")
        .join(titles, "title_code", "left")
        .where(F.col("sponsor_id").isNotNull())
        .groupBy("sponsor_id", "period")
        .agg(
            F.sum("is_new").cast("bigint").alias("recruits"),
            F.sum(F.when(F.col("title_rank").between(low, high), 1).otherwise(0))
            .cast("bigint")
            .alias("ranked_recruits"),
        )
    )


COHORT_SOURCES = ("member_months", "titles", "periods", "program_snapshots", "countries",
                  "badge_awards", "badges", "order_lines", "members")


def build_cohort(sources: Sources, month, snapshot_day=None,
                 spec: CohortSpec = CohortSpec()) -> DataFrame:
    """The 31-column cohort table of ``month`` (a first day, or a list of them).

    ``snapshot_day`` (default: each month's last day) picks the program
    snapshot and closes the graduation window, which opens on the month's
    first day.  Several months build in one plan, each joined to its own
    snapshot and window.  A repeated snapshot, award or panel row multiplies
    cohort rows, as a join does.
    """
    months = _months(month)
    if snapshot_day is not None and len(months) > 1:
        raise ValueError("an explicit snapshot day needs a single month")
    sources.check(*COHORT_SOURCES)

    day = (F.lit(as_date(snapshot_day)) if snapshot_day is not None
           else F.last_day(F.col("period")))
    days = ([as_date(snapshot_day)] if snapshot_day is not None
            else [last_day_py(m) for m in months])
    signups = eligible_signups(sources, months, spec).withColumn("_day", day)
    snapshot = sources.program_snapshots.where(
        F.col("snapshot_date").isin(days) if len(days) > 1 else F.col("snapshot_date") == F.lit(days[0])
    ).select(
        F.col("account_id"),
        F.col("member_id").alias("program_member_id"),
        "account_created", "last_login", "tasks_started", "tasks_completed", "badges_received",
        F.col("snapshot_date").alias("_snapshot_date"),
    )
    countries = sources.countries.select(
        F.col("country_code").alias("dim_country_code"), "country_name", "region_name"
    )
    grads = badge_earners(sources, months[0], max(days), spec.graduation_badge).select(
        F.col("account_id").cast("string").alias("grad_account_text"),
        F.col("badge_id").alias("grad_badge_id"),
        F.col("awarded_on").alias("_awarded_on"),
    )
    # Aggregate before joining: per-order partials spread a hot buyer (the
    # house account) over many tasks, and map-side combining leaves at most
    # one row per task for each buyer-month before the second shuffle.
    orders = monthly_order_rollup(sources, months).select(
        F.col("buyer_id"), F.col("period").alias("order_period"),
        F.col("order_count").alias("m_orders"), F.col("volume").alias("m_volume"),
    )
    recruits = recruit_rollup(sources, months, spec).select(
        F.col("sponsor_id"), F.col("period").alias("recruit_period"),
        F.col("recruits").alias("m_recruits"), F.col("ranked_recruits").alias("m_ranked"),
    )

    seven, one = spec.task_thresholds
    joined = (
        signups.join(
            snapshot,
            (F.col("member_id") == F.col("program_member_id"))
            & (F.col("_snapshot_date") == F.col("_day")),
            "left",
        )
        .join(countries, F.col("country_code") == F.col("dim_country_code"), "left")
        .join(
            grads,
            (F.col("account_id").cast("string") == F.col("grad_account_text"))
            & F.col("_awarded_on").between(F.col("period"), F.col("_day")),
            "left",
        )
        .join(
            orders,
            (F.col("member_id") == F.col("buyer_id")) & (F.col("period") == F.col("order_period")),
            "left",
        )
        .join(
            recruits,
            (F.col("member_id") == F.col("sponsor_id")) & (F.col("period") == F.col("recruit_period")),
            "left",
        )
    )
    measures = [
        F.col("period"),
        F.col("member_id"),
        F.col("dim_country_code").alias("country_code"),
        F.col("country_name"),
        F.col("region_name"),
        F.col("is_active"),
        F.col("is_new"),
        F.col("title_rank"),
        rank_band("title_rank", spec.rank_bands).alias("title_band"),
        presence_flag("program_member_id").alias("enrolled"),
        F.col("intent"),
        equality_flag("grad_badge_id", spec.graduation_badge).alias("graduated"),
        threshold_flag("tasks_completed", seven).alias("tasks_7"),
        threshold_flag("tasks_completed", one).alias("tasks_1"),
        F.col("account_id"),
        F.col("program_member_id"),
        F.col("account_created"),
        F.col("last_login"),
        F.col("tasks_started"),
        F.col("tasks_completed"),
        F.col("badges_received"),
        fill_zero("m_orders").cast("bigint").alias("order_count"),
        fill_zero("m_volume").cast("double").alias("volume"),
        fill_zero("m_recruits").cast("bigint").alias("recruits"),
        fill_zero("m_ranked").cast("bigint").alias("ranked_recruits"),
    ]
    placeholders = [F.lit(0).cast(dtype).alias(name) for name, dtype in OUTCOME_PLACEHOLDERS]
    return joined.select(*measures, *placeholders)


def conform_report(df: DataFrame) -> DataFrame:
    """Exactly the report schema: the 31 columns in order and type, helpers dropped.

    Raises ``ValueError`` naming any report column the frame lacks.
    """
    missing = [c for c in REPORT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"frame lacks report columns: {', '.join(missing)}")
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in REPORT_SCHEMA])
