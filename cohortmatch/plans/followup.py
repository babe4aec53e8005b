"""What becomes of each month's sign-ups in the months after they joined."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.functions.columns import round_half_away
from cohortmatch.functions.dates import first_of_month
from cohortmatch.operators.arms import label_groups
from cohortmatch.operators.cohort import GRADUATION_BADGE, CohortSpec, eligible_signups
from cohortmatch.operators.outcomes import panel_value_lookup
from cohortmatch.plans.comparisons import labelled_members
from cohortmatch.plans.study import MatchedCohort
from cohortmatch.sources.catalog import Sources

WINDOW_MONTHS = 6
#: Lowest title rank of each business band; the highest is 14.
BUSINESS_RANKS = {"reached_ba": 6, "reached_br": 7, "reached_bp": 9}
DASHBOARD_LEVELS = ("region_name", "title_band", "group")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _months_after(day: Column, period: str = "period") -> Column:
    return _month_number(day) - _month_number(F.col(period))


def _grid(rows: DataFrame, first: int, last_day) -> DataFrame:
    """Each row once for every month from ``first`` months after its period to the month of ``last_day``."""
    last = _months_after(F.lit(last_day).cast("date"))
    return rows.where(last >= first).withColumn("months_after", F.explode(F.sequence(F.lit(first), last)))


def outcome_curves(mc: MatchedCohort, sources: Sources) -> DataFrame:
    """Per cohort month, comparison group and month after sign-up: who still buys, and how much.

    One pass over the panel serves all cohorts and months.  Members without a
    row in a month count as buying nothing; they may return later.
    """
    members = labelled_members(mc).select("period", "member_id", "group")
    sizes = members.groupBy("period", "group").agg(F.count(F.lit(1)).alias("members"))
    panel = panel_value_lookup(sources.member_months)
    volume = F.when(F.col("_conflict"), F.raise_error(F.lit("several differing panel rows for one member and month"))).otherwise(
        round_half_away("_value", 0))
    seen = members.join(panel, (F.col("member_id") == F.col("_lookup_member")) & (F.col("_lookup_period") > F.col("period"))).select(
        "period", "group", _months_after(F.col("_lookup_period")).alias("months_after"), volume.alias("volume"))
    sums = seen.groupBy("period", "group", "months_after").agg(F.sum((F.col("volume") > 0).cast("long")).alias("retained"), F.sum("volume").alias("volume"))
    latest = sources.member_months.agg(F.max("period")).first()[0]
    full = _grid(sizes, 1, latest).join(sums, ["period", "group", "months_after"], "left")
    retained = F.coalesce("retained", F.lit(0))
    return full.select("period", "group", "months_after", "members", retained.alias("retained"), (retained / F.col("members")).alias("retention_rate"),
                       (F.coalesce("volume", F.lit(0.0)) / F.col("members")).alias("mean_volume"))


def signup_totals(report: DataFrame) -> DataFrame:
    """Each month's sign-ups, retention and volumes by region, title band and group, with every subtotal.

    ``totals_over`` names the levels that a row adds up; a region that is null
    without being named there holds members of unknown countries.
    """
    levels = list(DASHBOARD_LEVELS)
    members = label_groups(report).groupBy("period", "member_id").agg(
        *[F.max(c).alias(c) for c in (*levels, "retained", "volume", "next_volume")])
    sets = [["period", *chosen] for n in range(len(levels) + 1) for chosen in itertools.combinations(levels, n)]
    totals = members.groupingSets(sets, "period", *levels).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 1, F.lit(c)) for c in levels]).alias("totals_over"),
        F.count(F.lit(1)).alias("signups"), F.sum((F.col("retained") == 1).cast("long")).alias("retained"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("volume", "next_volume")])
    return totals.select("period", "totals_over", *levels, "signups", F.coalesce("retained", F.lit(0)).alias("retained"), "volume", "next_volume")


def program_funnel(sources: Sources, spec: CohortSpec = CohortSpec()) -> DataFrame:
    """Per sign-up month and month after it: how many had enrolled, completed tasks and graduated by then.

    Every step counts from the day it was first seen in any snapshot, so late
    joiners are included and no count ever falls.
    """
    months = [r["period_start"] for r in sources.periods.select("period_start").distinct().collect()]
    members = eligible_signups(sources, [first_of_month(m) for m in months], spec).select("period", "member_id").distinct()
    snapshots = sources.program_snapshots.where("member_id is not null")
    tasks = {f"tasks_{n}": F.min(F.when(F.col("tasks_completed") >= n, F.col("snapshot_date"))) for n in (1, 7, 8)}
    accounts = snapshots.groupBy("member_id", F.col("account_id").cast("string").alias("account")).agg(
        F.min("snapshot_date").alias("enrolled"), *[day.alias(name) for name, day in tasks.items()])
    awards = (sources.badge_awards.where(F.col("badge_id") == GRADUATION_BADGE).join(sources.badges.select("badge_id"), "badge_id", "left_semi")
              .groupBy(F.col("account_id").alias("account")).agg(F.min("awarded_on").alias("awarded")))
    # An award counts once its account is known to belong to the member.
    steps = ["enrolled", *tasks, "graduated"]
    reached = accounts.join(awards, "account", "left").withColumn(
        "graduated", F.when(F.col("awarded").isNotNull(), F.greatest("enrolled", "awarded"))).groupBy("member_id").agg(*[F.min(s).alias(s) for s in steps])

    first_seen = members.join(reached, "member_id", "left").select("period", F.inline(F.array(*[
        F.struct(F.lit(s).alias("step"), F.when(F.col(s).isNotNull(), F.greatest(_months_after(F.col(s)), F.lit(0))).alias("months_after")) for s in steps])))
    last = sources.program_snapshots.agg(F.max("snapshot_date")).first()[0]
    grid = _grid(members.groupBy("period").agg(F.count(F.lit(1)).alias("signups")), 0, last)
    return _reached_by_month(first_seen, grid, ["period"], steps).select("period", "months_after", "signups", *steps)


def rank_advancement(members: DataFrame, sources: Sources) -> DataFrame:
    """How many of each group had climbed above their first rank, and reached each business rank, by every later month.

    ``members`` holds period, member_id and group.  A rank counts from the first
    month in which it is seen, so later demotions take nobody out.
    """
    ranks = sources.member_months.select("member_id", "title_code", F.col("period").alias("month")).join(
        sources.titles.select("title_code", "title_rank"), "title_code")
    held = members.join(ranks, "member_id").where("month >= period").withColumn("months_after", _months_after(F.col("month")))
    own = Window.partitionBy("period", "member_id")
    held = held.withColumn("first_rank", F.max(F.when(F.col("months_after") == 0, F.col("title_rank"))).over(own))
    steps = {"risen": F.col("title_rank") > F.col("first_rank")} | {name: F.col("title_rank").between(low, 14) for name, low in BUSINESS_RANKS.items()}
    reached = held.groupBy("period", "group", "member_id").agg(*[F.min(F.when(is_met, F.col("months_after"))).alias(name) for name, is_met in steps.items()])
    first_seen = reached.select("period", "group", F.inline(F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("months_after")) for s in steps])))
    latest = sources.member_months.agg(F.max("period")).first()[0]
    grid = _grid(members.groupBy("period", "group").agg(F.count(F.lit(1)).alias("members")), 0, latest)
    return _reached_by_month(first_seen, grid, ["period", "group"], list(steps)).select("period", "group", "months_after", "members", *steps)


def _reached_by_month(first_seen: DataFrame, grid: DataFrame, keys: list[str], steps: list[str]) -> DataFrame:
    """``grid`` with the number of members who reached each step in that month or before."""
    new = first_seen.where("months_after is not null").groupBy(*keys, "months_after").agg(
        *[F.count(F.when(F.col("step") == s, 1)).alias(s) for s in steps])
    upto = Window.partitionBy(*keys).orderBy("months_after").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(new, [*keys, "months_after"], "left").select(
        *grid.columns, *[F.coalesce(F.sum(s).over(upto), F.lit(0)).alias(s) for s in steps])


def signups_of_all_months(sources: Sources, spec: CohortSpec = CohortSpec()) -> DataFrame:
    """period and member_id of every eligible sign-up."""
    months = [r["period_start"] for r in sources.periods.select("period_start").distinct().collect()]
    return eligible_signups(sources, [first_of_month(m) for m in months], spec).select("period", "member_id").distinct()


def late_joiner_effect(members: DataFrame, sources: Sources) -> DataFrame:
    """Volume of members who join the program after their sign-up month, against sign-ups of the same month who never join.

    Changes are taken from the month before joining.  Months without a panel row
    count as no volume.  The sums of a group fit in one map, with an entry for
    each calendar month.
    """
    joined = sources.program_snapshots.where("member_id is not null").groupBy("member_id").agg(F.trunc(F.min("snapshot_date"), "month").alias("joined"))
    cohort = members.join(joined, "member_id", "left").where("joined is null or joined > period")
    volume = F.when(F.col("_conflict"), F.raise_error(F.lit("several differing panel rows for one member and month"))).otherwise(F.col("_value"))
    panel = panel_value_lookup(sources.member_months).select(F.col("_lookup_member").alias("member_id"), F.col("_lookup_period").alias("month"), volume.alias("volume"))
    sums = cohort.join(panel, "member_id").where("month >= period").groupBy("period", "joined", "month").agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"))
    # Members without any volume still count, by an entry of their own month.
    sizes = cohort.groupBy("period", "joined").agg(F.count(F.lit(1)).alias("size")).select("period", "joined", F.col("period").alias("month"), "size")
    entries = sums.withColumn("size", F.lit(0)).unionByName(sizes.withColumn("volume", F.lit(0.0))).groupBy("period", "joined", "month").agg(
        F.sum("volume").alias("volume"), F.sum("size").alias("size"))
    curves = entries.groupBy("period", "joined").agg(F.sum("size").alias("size"), F.map_from_entries(F.collect_list(F.struct("month", "volume"))).alias("volumes"))
    others = curves.where("joined is null").select("period", F.col("size").alias("others"), F.col("volumes").alias("other_volumes"))
    latest = sources.member_months.agg(F.max("period")).first()[0]
    months = F.explode(F.sequence(F.col("period"), F.lit(latest).cast("date"), F.expr("interval 1 month")))
    rows = curves.where("joined is not null").join(others, "period", "left").where(F.col("period") <= F.lit(latest)).withColumn("month", months)

    def change(volumes: str, size: str) -> Column:
        now, before = (F.coalesce(F.try_element_at(volumes, m), F.lit(0.0)) for m in (F.col("month"), F.add_months("joined", -1)))
        return (now - before) / F.col(size)

    changed = rows.select("period", "joined", "month", F.col("size").alias("joiners"), F.coalesce("others", F.lit(0)).alias("others"),
                          change("volumes", "size").alias("joiner_change"), change("other_volumes", "others").alias("other_change"))
    return changed.withColumn("effect", F.col("joiner_change") - F.col("other_change"))


def six_month_lifetime(sources: Sources) -> DataFrame:
    """Volume, recruits and letters of intent of each member's first six calendar months.

    Members without a panel row in that time are left out.  A recruit counts in
    the month in which they are new and active, and only once.
    """
    first = _month_number(F.col("signup_date"))
    members = sources.members.select("member_id", "sponsor_id", first.alias("first"))
    panel = sources.member_months.select("member_id", _month_number(F.col("period")).alias("month"), "total_volume", "intent", "is_new", "is_active").distinct()
    inside = (F.col("month") >= F.col("first")) & (F.col("month") < F.col("first") + WINDOW_MONTHS)
    own = panel.join(members.select("member_id", "first"), "member_id").where(inside).groupBy("member_id").agg(
        F.sum("total_volume").alias("lifetime_value"), F.count_distinct(F.when(F.col("intent") == 1, F.col("month"))).alias("lifetime_intents"))
    joined = panel.where("is_new = 1 and is_active = 1").join(members.where("sponsor_id is not null").select("member_id", "sponsor_id"), "member_id")
    sponsors = members.select(F.col("member_id").alias("sponsor_id"), "first")
    recruits = joined.join(sponsors, "sponsor_id").where(inside).groupBy("sponsor_id").agg(F.count_distinct("member_id").alias("recruits"))
    return own.join(recruits, F.col("member_id") == F.col("sponsor_id"), "left").select(
        "member_id", "lifetime_value", F.coalesce("recruits", F.lit(0)).alias("lifetime_recruits"), "lifetime_intents")
