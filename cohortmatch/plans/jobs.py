"""Runnable jobs: each takes a session and a folder of source tables.

Every job reads ``<source_dir>/<table>.parquet`` and returns a DataFrame with
the columns its docstring names.  Jobs that maintain a reporting table write
it to a fresh folder under the session's checkpoint root unless a
``report_path`` is given, and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortmatch.functions.columns import rank_band
from cohortmatch.functions.dates import add_months_py, as_date, month_range
from cohortmatch.operators import cohort as cohort_ops
from cohortmatch.operators import quality, stats
from cohortmatch.operators.arms import (
    PARTIAL,
    POOL,
    TREATED,
    arm_positions,
    distinct_members,
    label_groups,
    preview,
    union_arms,
)
from cohortmatch.operators.cohort import SIX_COUNTRIES, CohortSpec, conform_report
from cohortmatch.operators.matching import match_workload as match_workload_op
from cohortmatch.operators.matching import nearest_controls
from cohortmatch.operators.outcomes import (
    backfill_lifetime as backfill_lifetime_op,
    backfill_next_volume as backfill_next_volume_op,
    backfill_retention as backfill_retention_op,
    lifetime_values,
    members_in_lifetime,
    next_month_volume as next_month_volume_op,
)
from cohortmatch.operators.propensity import fit_propensity
from cohortmatch.operators.scaling import column_ranges, minmax_scale
from cohortmatch.operators.sponsorship import downline_totals
from cohortmatch.plans import comparisons as cmp
from cohortmatch.plans import followup, reporting
from cohortmatch.plans.study import DEFAULT_MIN_TASKS, VARIANT_FEATURES, match_cohort, matched_cohort
from cohortmatch.session import stored, work_folder
from cohortmatch.sources import windowed_sql
from cohortmatch.sources.catalog import Sources
from cohortmatch.sources.extracts import report_round_trip
from cohortmatch.sources.report_store import read_report
from cohortmatch.sources.report_store import report_versions as published_versions
from cohortmatch.streaming import rollups

DEFAULT_MONTH = "2019-05-01"
COUNTRIES = cohort_ops.DEFAULT_COUNTRIES
PAIR_COLUMNS = ["treated_id", "control_id", "match_order", "distance"]


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources.at(spark, source_dir)


def _spec(countries) -> CohortSpec:
    return CohortSpec(countries=tuple(countries))


# ---------------------------------------------------------------- cohort build


def build_cohort(spark, source_dir, month=DEFAULT_MONTH, snapshot_day=None, countries=COUNTRIES):
    """The 31-column cohort table of one month."""
    return cohort_ops.build_cohort(_sources(spark, source_dir), month, snapshot_day, _spec(countries))


def eligible_signups(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """The month's eligible new sign-ups with their title rank."""
    return cohort_ops.eligible_signups(_sources(spark, source_dir), month, _spec(countries))


def program_snapshot_on_day(spark, source_dir, day="2019-05-31"):
    """Program progress of every account as of exactly one snapshot day."""
    return cohort_ops.snapshot_at(_sources(spark, source_dir), day)


def graduates_in_window(spark, source_dir, start=DEFAULT_MONTH, end="2019-05-31",
                        badge_id=cohort_ops.GRADUATION_BADGE):
    """Graduation badge awards within [start, end], one row per award."""
    return cohort_ops.badge_earners(_sources(spark, source_dir), start, end, badge_id)


def order_totals(spark, source_dir, month=DEFAULT_MONTH):
    """Volume of each (buyer, order) in a month over counted lines."""
    lines = cohort_ops.counted_lines(_sources(spark, source_dir), month)
    return cohort_ops.order_totals(lines).select("buyer_id", "order_id", "order_volume")


def monthly_order_rollup(spark, source_dir, month=None):
    """Per buyer and month: order count and volume rounded once after summing."""
    return cohort_ops.monthly_order_rollup(_sources(spark, source_dir), month)


def recruit_rollup(spark, source_dir, month=DEFAULT_MONTH):
    """Per sponsor and month: new active recruits and those with a business rank."""
    return cohort_ops.recruit_rollup(_sources(spark, source_dir), month)


def title_bands(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Count of a month's eligible sign-ups per title band."""
    signups = cohort_ops.eligible_signups(_sources(spark, source_dir), month, _spec(countries))
    return signups.groupBy(rank_band("title_rank").alias("title_band")).agg(
        F.count(F.lit(1)).alias("members")
    )


def enrollment_flags(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Per cohort row: enrolled, graduated and the task flags."""
    return build_cohort(spark, source_dir, month, countries=countries).select(
        "member_id", "enrolled", "graduated", "tasks_7", "tasks_1"
    )


def cohort_country_regions(spark, source_dir, month=DEFAULT_MONTH, countries=SIX_COUNTRIES):
    """Cohort size and enrolment per country and region, unknown countries kept."""
    cohort = build_cohort(spark, source_dir, month, countries=countries)
    return cohort.groupBy("country_code", "country_name", "region_name").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(F.when(F.col("enrolled") == 1, F.col("member_id"))).alias("enrolled"),
    )


def _members(spark, source_dir, month, countries, variant="volume", min_tasks=None):
    from cohortmatch.plans.study import cohort_members

    cohort = build_cohort(spark, source_dir, month, countries=countries)
    if min_tasks is None:
        return cohort, cohort_members(cohort, variant)
    return cohort, cohort_members(cohort, "strict", min_tasks)


def cohort_arms(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Distinct cohort members split into 'treated' and 'pool'."""
    _, members = _members(spark, source_dir, month, countries)
    return members.select("member_id", "arm", "volume", "recruits", "intent")


def participation_arms(spark, source_dir, month=DEFAULT_MONTH, min_tasks=DEFAULT_MIN_TASKS,
                       countries=COUNTRIES):
    """Distinct cohort members split into 'treated', 'partial' and 'pool'."""
    _, members = _members(spark, source_dir, month, countries, min_tasks=min_tasks)
    return members.select("member_id", "arm", "tasks_completed")


def arm_row_index(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Position 1..n of each member within its arm by member id."""
    _, members = _members(spark, source_dir, month, countries)
    return arm_positions(members.select("member_id", "arm"), ["arm"]).select(
        "member_id", "arm", F.col("position").cast("bigint").alias("position")
    )


def cohort_preview(spark, source_dir, month=DEFAULT_MONTH, n=6, countries=COUNTRIES):
    """The n smallest member ids of each arm with volume and enrolment."""
    _, members = _members(spark, source_dir, month, countries)
    return preview(members.select("member_id", "arm", "volume", "enrolled"), n, ["arm"]).select(
        "arm", "member_id", "volume", "enrolled"
    )


def covariate_ranges(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Minimum, maximum and span of each matching covariate over the cohort rows."""
    cohort = build_cohort(spark, source_dir, month, countries=countries)
    return column_ranges(cohort, ["volume", "recruits", "intent"])


def minmax_scaled_features(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Cohort rows with volume, intent and recruits scaled to [0, 1] over the cohort."""
    cohort = build_cohort(spark, source_dir, month, countries=countries)
    return minmax_scale(cohort, ["volume", "intent", "recruits"]).select(
        "member_id", "enrolled", "volume_scaled", "intent_scaled", "recruits_scaled"
    )


# ---------------------------------------------------------------- matching


def _matched(spark, source_dir, month, variant, countries, min_tasks=DEFAULT_MIN_TASKS):
    return matched_cohort(_sources(spark, source_dir), month, variant, _spec(countries), min_tasks)


def greedy_match_volume(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Greedy one-to-one matching of participants on first-month volume."""
    return _matched(spark, source_dir, month, "volume", countries).pairs.select(*PAIR_COLUMNS)


def greedy_match_raw_covariates(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Greedy matching on unscaled volume, recruits and intent."""
    return _matched(spark, source_dir, month, "raw", countries).pairs.select(*PAIR_COLUMNS)


def greedy_match_scaled_covariates(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Greedy matching on min-max scaled volume, intent and recruits."""
    return _matched(spark, source_dir, month, "scaled", countries).pairs.select(*PAIR_COLUMNS)


def greedy_match_strict(spark, source_dir, month=DEFAULT_MONTH, min_tasks=DEFAULT_MIN_TASKS,
                        countries=COUNTRIES):
    """Greedy volume matching of members with at least ``min_tasks`` completed tasks."""
    return _matched(spark, source_dir, month, "strict", countries, min_tasks).pairs.select(*PAIR_COLUMNS)


def propensity_match(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Greedy matching on the fitted enrolment propensity, with both propensities."""
    mc = _matched(spark, source_dir, month, "propensity", countries)
    values = cmp.pair_values(mc, ["propensity", "volume"])
    return values.select(
        *PAIR_COLUMNS, "treated_propensity", "control_propensity", "treated_volume", "control_volume"
    )


def nearest_control(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Every participant's single nearest non-participant by volume, reuse allowed."""
    _, members = _members(spark, source_dir, month, countries)
    treated = members.where(F.col("arm") == TREATED)
    pool = members.where(F.col("arm") == POOL)
    return nearest_controls(treated, pool, ["volume"], k=1, by=["period"]).select(
        "treated_id", "control_id", "distance"
    )


def nearest_controls_k(spark, source_dir, month=DEFAULT_MONTH, k=5, countries=COUNTRIES):
    """Every participant's k nearest non-participants on raw covariates, ranked."""
    _, members = _members(spark, source_dir, month, countries)
    treated = members.where(F.col("arm") == TREATED)
    pool = members.where(F.col("arm") == POOL)
    return nearest_controls(treated, pool, list(VARIANT_FEATURES["raw"]), k=k, by=["period"]).select(
        "treated_id", "rank", "control_id", "distance"
    )


def pair_differences(spark, source_dir, month=DEFAULT_MONTH, variant="volume", countries=COUNTRIES):
    """Per pair: treated minus control first-month volume."""
    mc = _matched(spark, source_dir, month, variant, countries)
    return cmp.pair_differences(mc).select(
        "treated_id", "control_id", "match_order", "treated_volume", "control_volume", "difference"
    )


def match_quality_summary(spark, source_dir, month=DEFAULT_MONTH, variant="volume",
                          countries=COUNTRIES):
    """Six-number summary of one match's pair volume differences."""
    return cmp.match_quality(_matched(spark, source_dir, month, variant, countries))


def control_usage_counts(spark, source_dir, month=DEFAULT_MONTH, variant="volume",
                         countries=COUNTRIES):
    """Number of pairs naming each control."""
    pairs = _matched(spark, source_dir, month, variant, countries).pairs
    return pairs.groupBy("control_id").agg(F.count(F.lit(1)).alias("uses"))


def matched_pair_values(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Raw-covariate pairs with both members' covariates, in match order."""
    mc = _matched(spark, source_dir, month, "raw", countries)
    values = cmp.pair_values(mc, ["volume", "recruits", "intent"])
    return values.select(
        "match_order", "treated_id", "control_id", "treated_volume", "control_volume",
        "treated_recruits", "control_recruits", "treated_intent", "control_intent",
    ).orderBy("match_order")


def sorted_pairs(spark, source_dir, month=DEFAULT_MONTH, variant="volume", countries=COUNTRIES):
    """Pair differences in treated order, unmatched positions last."""
    mc = _matched(spark, source_dir, month, variant, countries)
    return cmp.pair_differences(mc).select(
        "match_order", "treated_id", "control_id", "difference"
    ).orderBy(F.asc_nulls_last("match_order"))


def control_flags(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Cohort rows with the control flag from the volume match."""
    mc = _matched(spark, source_dir, month, "volume", countries)
    return mc.flagged().select("member_id", "enrolled", "is_control")


def group_labels(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Cohort rows labelled '1.0' enrolled, '0.1' control or '0.0' unmatched pool."""
    mc = _matched(spark, source_dir, month, "volume", countries)
    return label_groups(mc.flagged()).select("member_id", "enrolled", "is_control", "group")


def report_conform(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """A flagged cohort in the report schema (helper columns removed)."""
    mc = _matched(spark, source_dir, month, "volume", countries)
    with_helpers = mc.flagged().join(
        mc.members.select("period", "member_id", "arm"), ["period", "member_id"], "left"
    )
    return conform_report(with_helpers).select(
        "period", "member_id", "enrolled", "is_control", "volume", "next_volume",
        "lifetime_value", "lifetime_recruits",
    )


def stacked_report_rows(spark, source_dir, month=DEFAULT_MONTH, min_tasks=DEFAULT_MIN_TASKS,
                        countries=COUNTRIES):
    """The strict study's arms stacked back into one cohort table, duplicates kept."""
    mc = _matched(spark, source_dir, month, "strict", countries, min_tasks)
    rows = mc.flagged().join(mc.members.select("period", "member_id", "arm"),
                             ["period", "member_id"], "inner")
    arms = [rows.where(F.col("arm") == a) for a in (POOL, TREATED, PARTIAL)]
    return union_arms(*arms).select("member_id", "enrolled", "is_control", "tasks_completed", "volume")


def group_means_before_matching(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Rows, mean intent and mean volume of enrolled and non-enrolled cohort rows."""
    cohort = build_cohort(spark, source_dir, month, countries=countries)
    return cohort.groupBy("enrolled").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("intent").alias("mean_intent"),
        F.avg("volume").alias("mean_volume"),
    )


def enrollment_propensity(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Fitted probability of enrolling given volume, recruits and intent."""
    cohort = build_cohort(spark, source_dir, month, countries=countries)
    members = distinct_members(cohort)
    return fit_propensity(members).select("member_id", "enrolled", "propensity")


# ---------------------------------------------------------------- group statistics


def cohort_volume_comparison(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Volume, next-month volume and retention of participants, controls and the rest."""
    sources = _sources(spark, source_dir)
    mc = matched_cohort(sources, month, "volume", _spec(countries))
    members = cmp.with_member_outcomes(cmp.labelled_members(mc), sources)
    return cmp.volume_comparison(members).select(
        "group", "members", "mean_volume", "mean_next_volume", "retention_rate"
    )


def volume_summary_by_group(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Six-number summary of volume and next-month volume per comparison group."""
    sources = _sources(spark, source_dir)
    mc = matched_cohort(sources, month, "volume", _spec(countries))
    members = cmp.with_member_outcomes(cmp.labelled_members(mc), sources)
    long = stats.long_format(members, ["volume", "next_volume"], ["group"])
    return stats.six_number_summary(long, "value", ["group", "variable"])


def _raw_labelled_rows(spark, source_dir, month, countries):
    return cmp.labelled_cohort_rows(_matched(spark, source_dir, month, "raw", countries))


def describe_groups(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Full descriptive statistics of volume, recruits and intent per group."""
    rows = _raw_labelled_rows(spark, source_dir, month, countries)
    return stats.describe_by(rows, ["volume", "recruits", "intent"], ["group"])


def trimmed_means(spark, source_dir, month=DEFAULT_MONTH, trim=0.1, countries=COUNTRIES):
    """Trimmed mean of first-month volume per comparison group."""
    rows = _raw_labelled_rows(spark, source_dir, month, countries)
    return stats.trimmed_mean(rows, "volume", ["group"], trim)


def median_abs_deviations(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Median and scaled MAD of first-month volume per comparison group."""
    rows = _raw_labelled_rows(spark, source_dir, month, countries)
    return stats.median_abs_deviation(rows, "volume", ["group"])


def _box_rows(spark, source_dir, month, countries, variable):
    rows = _raw_labelled_rows(spark, source_dir, month, countries)
    if variable == "next_volume":
        rows = cmp.with_member_outcomes(rows.drop("next_volume", "retained"), _sources(spark, source_dir))
    return rows


def boxplot_stats(spark, source_dir, month=DEFAULT_MONTH, variable="volume", countries=COUNTRIES):
    """Quartiles, mean, Tukey whiskers and outlier count per group."""
    rows = _box_rows(spark, source_dir, month, countries, variable)
    return stats.boxplot_stats(rows, variable, ["group"])


def boxplot_outliers(spark, source_dir, month=DEFAULT_MONTH, variable="volume", countries=COUNTRIES):
    """Cohort rows beyond their group's Tukey fences."""
    rows = _box_rows(spark, source_dir, month, countries, variable)
    return stats.boxplot_outliers(rows.select("group", "member_id", variable), variable, ["group"]).select(
        "group", "member_id", F.col(variable).cast("double").alias("value"), "side"
    )


def strict_participation_study(spark, source_dir, month=DEFAULT_MONTH, min_tasks=DEFAULT_MIN_TASKS,
                               countries=COUNTRIES):
    """Per arm (treated, partial, control, pool): members, mean volume and mean intent."""
    mc = _matched(spark, source_dir, month, "strict", countries, min_tasks)
    controls = mc.pairs.select("period", F.col("control_id").alias("member_id"),
                               F.lit(True).alias("_matched"))
    members = mc.members.join(controls, ["period", "member_id"], "left").withColumn(
        "arm",
        F.when((F.col("arm") == POOL) & F.col("_matched").isNotNull(), F.lit("control"))
        .otherwise(F.col("arm")),
    )
    return members.groupBy("arm").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("volume").alias("mean_volume"),
        F.avg("intent").alias("mean_intent"),
    )


def pair_outcome_differences(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Per volume-matched pair: treated minus control outcomes."""
    sources = _sources(spark, source_dir)
    mc = matched_cohort(sources, month, "volume", _spec(countries))
    return cmp.pair_outcome_differences(mc, sources).select(
        "treated_id", "control_id", "next_volume_diff", "retained_diff", "lifetime_diff"
    )


def cohort_trend(spark, source_dir, first="2018-01-01", last="2019-12-01", countries=COUNTRIES):
    """Per month: cohort size, enrolment, graduation, mean volume and zero-volume count."""
    sources = _sources(spark, source_dir)
    cohort = cohort_ops.build_cohort(sources, month_range(first, last), None, _spec(countries))
    members = cohort.groupBy("period", "member_id").agg(
        F.max("enrolled").alias("enrolled"), F.max("graduated").alias("graduated"),
        F.max("volume").alias("volume"),
    )
    return members.groupBy("period").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("enrolled").cast("bigint").alias("enrolled"),
        F.sum("graduated").cast("bigint").alias("graduated"),
        F.avg("volume").alias("mean_volume"),
        F.sum((F.col("volume") == 0).cast("long")).alias("zero_volume"),
    )


# ---------------------------------------------------------------- outcomes and the report


def next_month_volume(spark, source_dir, month=None):
    """Each panel member's volume one calendar month later, rounded, or null."""
    return next_month_volume_op(_sources(spark, source_dir).member_months, month)


def _report_months(sources, first, last, countries=COUNTRIES):
    return cohort_ops.build_cohort(sources, month_range(first, last), None, _spec(countries))


def backfill_next_volume(spark, source_dir, start="2019-04-01", end="2019-05-01"):
    """Report rows (cohorts of start-1 .. end+1) with next-month volume filled for [start, end]."""
    sources = _sources(spark, source_dir)
    report = _report_months(sources, add_months_py(start, -1), add_months_py(end, 1))
    return backfill_next_volume_op(report, sources.member_months, start, end).select(
        "period", "member_id", "next_volume"
    )


def backfill_retention(spark, source_dir, start="2019-04-01", end="2019-05-01"):
    """The same report after the retention backfill."""
    sources = _sources(spark, source_dir)
    report = _report_months(sources, add_months_py(start, -1), add_months_py(end, 1))
    filled = backfill_next_volume_op(report, sources.member_months, start, end)
    return backfill_retention_op(filled, start, end).select("period", "member_id", "next_volume", "retained")


def backfill_lifetime(spark, source_dir, start="2019-03-01", end="2019-06-01"):
    """Report rows of [start, end] with lifetime measures copied onto listed members."""
    sources = _sources(spark, source_dir)
    report = _report_months(sources, start, end)
    return backfill_lifetime_op(report, sources.lifetime).select(
        "period", "member_id", "lifetime_value", "lifetime_recruits", "lifetime_intents"
    )


def lifetime_lookup(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Per distinct cohort member: whether a lifetime row exists, and its measures."""
    sources = _sources(spark, source_dir)
    members = build_cohort(spark, source_dir, month, countries=countries).select("member_id").distinct()
    return lifetime_values(members, sources.lifetime).select(
        "member_id", "found", "lifetime_value", "lifetime_recruits", "lifetime_intents"
    )


def lifetime_members_in_report(spark, source_dir, start="2019-03-01", end="2019-06-01"):
    """Report rows whose member has a lifetime record."""
    sources = _sources(spark, source_dir)
    return members_in_lifetime(_report_months(sources, start, end), sources.lifetime).select(
        "period", "member_id"
    )


def append_report_month(spark, source_dir, month=DEFAULT_MONTH, mode="replace", report_path=None,
                        countries=COUNTRIES):
    """Store a flagged cohort month in a partitioned report; return the report read back."""
    path = report_path or work_folder(spark, "report")
    reporting.store_matched_month(spark, _sources(spark, source_dir), path, month, "volume",
                                  _spec(countries), mode)
    return read_report(spark, path).select("period", "member_id", "is_control", "volume")


def monthly_refresh(spark, source_dir, as_of="2019-06-15", report_path=None):
    """The monthly run of a day against a report (fresh unless given); return the report after it."""
    path = report_path or work_folder(spark, "report")
    reporting.monthly_refresh(spark, _sources(spark, source_dir), path, as_of)
    return read_report(spark, path).select(
        "period", "member_id", "is_control", "retained", "next_volume",
        "lifetime_value", "lifetime_recruits", "lifetime_intents",
    )


def two_month_refresh(spark, source_dir, report_path=None):
    """Two consecutive monthly runs (2019-06-15, then 2019-07-15) on one report."""
    path = report_path or work_folder(spark, "report")
    sources = _sources(spark, source_dir)
    for as_of in ("2019-06-15", "2019-07-15"):
        reporting.monthly_refresh(spark, sources, path, as_of)
    return read_report(spark, path).select(
        "period", "member_id", "is_control", "retained", "next_volume", "lifetime_value"
    )


def report_versions(spark, source_dir, first="2019-02-15", runs=12, report_path=None):
    """Monthly runs on one report, and each stored month's totals as they stood after every run."""
    path, sources, totals = report_path or work_folder(spark, "report"), _sources(spark, source_dir), None
    versions = {}
    days = [add_months_py(first, n).replace(day=as_date(first).day) for n in range(runs)]
    for day in reporting.monthly_refreshes(spark, sources, path, days):
        versions[day] = published_versions(spark, path)[-1]
    for day, version in versions.items():
        stood = read_report(spark, path, version=version).groupBy(F.lit(day).alias("as_of"), "period").agg(
            F.count(F.lit(1)).alias("stored_rows"), F.sum("is_control").alias("controls"), F.sum("retained").alias("retained"),
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("next_volume", "lifetime_value")])
        totals = stood if totals is None else totals.unionByName(stood)
    return totals


def outcome_backfill(spark, source_dir, start="2019-04-01", end="2019-05-01", report_path=None,
                     first="2019-03-01", last="2019-06-01"):
    """Backfill a stored report (built for [first, last] unless given) for [start, end]."""
    sources = _sources(spark, source_dir)
    path = report_path
    if path is None:
        path = work_folder(spark, "report")
        reporting.store_matched_month(spark, sources, path, month_range(first, last))
    reporting.backfill_report(spark, sources, path, start, end)
    return read_report(spark, path).select(
        "period", "member_id", "retained", "next_volume", "lifetime_value",
        "lifetime_recruits", "lifetime_intents",
    )


def cohort_history_build(spark, source_dir, first="2018-01-01", last="2019-11-01", report_path=None,
                         countries=COUNTRIES):
    """Every month of [first, last] built, matched on its own, stored and backfilled."""
    path = report_path or work_folder(spark, "report")
    reporting.build_history(spark, _sources(spark, source_dir), path, first, last, _spec(countries))
    return reporting.report_months(spark, path, first, last).select(
        "period", "member_id", "enrolled", "is_control", "volume", "retained", "next_volume",
        "lifetime_value",
    )


def retention_by_group(spark, source_dir, first="2018-01-01", last="2019-11-01", report_path=None,
                       countries=COUNTRIES):
    """Per month and group of the history report: retention and mean outcomes."""
    rows = cohort_history_build(spark, source_dir, first, last, report_path, countries)
    return label_groups(rows).groupBy("period", "group").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("retained").cast("bigint").alias("retained"),
        (F.sum("retained") / F.count(F.lit(1))).alias("retention_rate"),
        F.avg("next_volume").alias("mean_next_volume"),
        F.avg("lifetime_value").alias("mean_lifetime_value"),
    )


def matched_outcome_differences(spark, source_dir, first="2018-01-01", last="2019-11-01",
                                countries=COUNTRIES):
    """Per month: pairs and the mean outcome gaps between participants and controls."""
    sources = _sources(spark, source_dir)
    mc = matched_cohort(sources, month_range(first, last), "volume", _spec(countries))
    return cmp.matched_outcome_summary(mc, sources).select(
        "period", "pairs", "treated_retention", "control_retention",
        "mean_next_volume_diff", "mean_lifetime_diff",
    )


def cohort_balance_by_covariate(spark, source_dir, first="2018-01-01", last="2019-11-01",
                                variant="volume", countries=COUNTRIES):
    """Per month and covariate: standardised mean differences before and after matching."""
    sources = _sources(spark, source_dir)
    mc = matched_cohort(sources, month_range(first, last), variant, _spec(countries))
    return cmp.covariate_balance(mc).select(
        "period", "covariate", "treated", "pool", "controls", "treated_mean", "pool_mean",
        "control_mean", "smd_before", "smd_after",
    )


def match_workload(spark, source_dir, first="2018-01-01", last="2019-11-01", variant="volume",
                   countries=COUNTRIES):
    """Per month: participants, pool, distinct vectors and the hottest pool cell."""
    from cohortmatch.plans.study import cohort_members

    sources = _sources(spark, source_dir)
    cohort = cohort_ops.build_cohort(sources, month_range(first, last), None, _spec(countries))
    members = cohort_members(cohort, variant)
    return match_workload_op(members, VARIANT_FEATURES[variant]).select(
        "period", "treated", "pool", "treated_vectors", "pool_cells", "largest_cell",
        "largest_cell_share",
    )


def matched_effect_estimates(spark, source_dir, first="2018-01-01", last="2019-11-01",
                             countries=COUNTRIES):
    """Per month and outcome: paired effect, standard error, 95% interval and discordant pairs."""
    sources = _sources(spark, source_dir)
    mc = matched_cohort(sources, month_range(first, last), "volume", _spec(countries))
    return cmp.effect_estimates(cmp.pair_outcome_differences(mc, sources)).select(
        "period", "outcome", "pairs", "mean_diff", "sd_diff", "std_error", "ci_low", "ci_high",
        "treated_only", "control_only",
    )


def raw_covariate_study(spark, source_dir, month=DEFAULT_MONTH, backfill_month="2019-02-01",
                        report_path=None, countries=COUNTRIES):
    """Store month M matched on raw covariates, backfill month B, describe M's groups."""
    sources = _sources(spark, source_dir)
    path = report_path or work_folder(spark, "report")
    reporting.store_matched_month(spark, sources, path, month, "raw", _spec(countries))
    reporting.backfill_report(spark, sources, path, backfill_month, backfill_month)
    stored = reporting.report_months(spark, path, month, month)
    return stats.describe_by(label_groups(stored), ["volume", "recruits", "intent"], ["group"])


def scaled_covariate_study(spark, source_dir, month=DEFAULT_MONTH, report_path=None,
                           countries=COUNTRIES):
    """Store month M matched on scaled covariates; return the unscaled balance summary."""
    sources = _sources(spark, source_dir)
    path = report_path or work_folder(spark, "report")
    mc = reporting.store_matched_month(spark, sources, path, month, "scaled", _spec(countries))
    return cmp.match_quality(mc)


def report_restatement(spark, source_dir, month=DEFAULT_MONTH, grace_days=5, report_path=None,
                       countries=COUNTRIES):
    """Rows of a stored month that differ once the month is rebuilt from today's sources.

    With a ``report_path`` the month stored there is read and never written.
    Without one, the month as it looked at its close stands in for it: built
    from the order lines that had arrived ``grace_days`` after month end.  Each
    source-derived measure whose stored value differs is listed with both values.
    """
    sources = _sources(spark, source_dir)
    if report_path is None:
        at_close = sources.with_tables(order_lines=sources.order_lines.where(~quality.late_flag(grace_days)))
        stored = cohort_ops.build_cohort(at_close, month, None, _spec(countries))
    else:
        stored = reporting.report_months(spark, report_path, month, month)
    rebuilt = cohort_ops.build_cohort(sources, month, None, _spec(countries))
    measures = ["order_count", "volume", "recruits", "ranked_recruits", "enrolled", "graduated", "is_active", "title_rank",
                "intent", "country_code", "tasks_7", "tasks_1", "tasks_started", "tasks_completed", "badges_received"]

    def per_member(df, tag):
        return df.groupBy("period", "member_id").agg(
            *[F.max(F.col(c).cast("double")).alias(f"{tag}_{c}") for c in measures]
        )

    joined = per_member(stored, "s").join(per_member(rebuilt, "r"), ["period", "member_id"], "full")
    entries = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"s_{c}").alias("stored_value"),
                 F.col(f"r_{c}").alias("rebuilt_value"))
        for c in measures
    ])
    return joined.select("period", "member_id", F.inline(entries)).where(
        ~F.col("stored_value").eqNullSafe(F.col("rebuilt_value"))
    )


def cohort_csv_export(spark, source_dir, month=DEFAULT_MONTH, folder=None, countries=COUNTRIES):
    """Write the cohort as a CSV extract and read it back with the report schema."""
    target = folder or work_folder(spark, "extract")
    cohort = build_cohort(spark, source_dir, month, countries=countries)
    return report_round_trip(spark, cohort, target).select(
        "period", "member_id", "country_name", "enrolled", "last_login", "volume"
    )


# ---------------------------------------------------------------- after sign-up


def outcome_curves(spark, source_dir, first="2018-01-01", last="2019-11-01", countries=COUNTRIES):
    """Per cohort month, group and month after sign-up: retention and mean volume."""
    sources = _sources(spark, source_dir)
    return followup.outcome_curves(matched_cohort(sources, month_range(first, last), "volume", _spec(countries)), sources)


def signup_dashboard(spark, source_dir, first="2018-01-01", last="2019-11-01", report_path=None, countries=COUNTRIES):
    """Monthly sign-up totals of the history report by region, title band and group, with every subtotal."""
    path = report_path or work_folder(spark, "report")
    reporting.build_history(spark, _sources(spark, source_dir), path, first, last, _spec(countries))
    return followup.signup_totals(reporting.report_months(spark, path, first, last))


def program_funnel(spark, source_dir, countries=COUNTRIES):
    """Per sign-up month and month after it: members enrolled, with tasks done, and graduated by then."""
    return followup.program_funnel(_sources(spark, source_dir), _spec(countries))


def rank_advancement(spark, source_dir, first="2018-01-01", last="2019-11-01", countries=COUNTRIES):
    """Per cohort month, group and month after sign-up: members who have risen, and who reached each business rank."""
    sources = _sources(spark, source_dir)
    mc = matched_cohort(sources, month_range(first, last), "volume", _spec(countries))
    return followup.rank_advancement(cmp.labelled_members(mc).select("period", "member_id", "group"), sources)


def late_joiner_effect(spark, source_dir, countries=COUNTRIES):
    """What joining the program months after sign-up does to a member's volume, against sign-ups who never join."""
    sources = _sources(spark, source_dir)
    return followup.late_joiner_effect(followup.signups_of_all_months(sources, _spec(countries)), sources)


def six_month_lifetime(spark, source_dir):
    """The lifetime table that the report's backfill reads, built from panel and sponsors."""
    return followup.six_month_lifetime(_sources(spark, source_dir))


def downline_rollup(spark, source_dir, month=DEFAULT_MONTH):
    """Per sponsor: everyone below them, how deep that goes, and its active members and volume in a month."""
    sources = _sources(spark, source_dir)
    panel = sources.member_months.where(F.col("period") == F.lit(month).cast("date"))
    measures = panel.groupBy("member_id").agg(F.max((F.col("is_active") == 1).cast("long")).alias("active"), F.max("total_volume").alias("volume"))
    return downline_totals(sources.members, measures, ["active", "volume"])


def propensity_weighted_effect(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """Participants' outcomes against those of all others, weighted by their odds of enrolling."""
    sources = _sources(spark, source_dir)
    members = fit_propensity(distinct_members(build_cohort(spark, source_dir, month, countries=countries)))
    return cmp.weighted_effect(cmp.with_member_outcomes(members, sources, lifetime=True), ["next_volume", "retained", "lifetime_value"])


def matching_comparison(spark, source_dir, month=DEFAULT_MONTH, countries=COUNTRIES):
    """One row for each of the four matchings of a month: balance and outcomes of its pairs."""
    sources = _sources(spark, source_dir)
    cohort = stored(build_cohort(spark, source_dir, month, countries=countries), "cohort")
    members = stored(cmp.with_member_outcomes(distinct_members(cohort), sources), "members")
    rows = None
    for method, variant in (("volume", "volume"), ("raw_covariates", "raw"), ("scaled_covariates", "scaled"), ("strict", "strict")):
        row = cmp.match_comparison(match_cohort(cohort, variant), members).select(F.lit(method).alias("method"), "*")
        rows = row if rows is None else rows.unionByName(row)
    return rows


# ---------------------------------------------------------------- source checks


def validate_sources(spark, source_dir):
    """Per table and check: the number of rows or columns that fail it."""
    return quality.validate_sources(_sources(spark, source_dir))


DEFAULT_WINDOW_QUERY = """
SELECT period, country_code, count(*) AS members, count_if(is_new = 1) AS new_members,
       sum(total_volume) AS volume
FROM (SELECT DISTINCT * FROM member_months WHERE period BETWEEN :start AND :end)
GROUP BY period, country_code
"""


def query_window(spark, source_dir, text=DEFAULT_WINDOW_QUERY, start="2019-01-01", end="2019-06-01"):
    """Rows of an analyst's own query text over the source tables between two dates.

    The default text counts the panel by month and country.
    """
    return windowed_sql.query_window(_sources(spark, source_dir), text, start, end)


def missing_month_end_snapshots(spark, source_dir):
    """Months whose last day has no snapshot file."""
    return quality.missing_month_end_snapshots(_sources(spark, source_dir))


def unmatched_badge_accounts(spark, source_dir):
    """Award account texts matching no program account, and whether a cleaned text would."""
    return quality.unmatched_badge_accounts(_sources(spark, source_dir))


def late_order_lines(spark, source_dir, grace_days=5):
    """Per month: lines, late lines and late counted volume."""
    return quality.late_order_lines(_sources(spark, source_dir), grace_days)


def volume_at_close(spark, source_dir, grace_days=5):
    """Buyer-months whose measures changed after the month closed."""
    return quality.volume_at_close(_sources(spark, source_dir), grace_days)


def month_bounds(spark, source_dir):
    """First and last day of each commission month."""
    return quality.month_bounds(_sources(spark, source_dir))


def approx_volume_quantiles(spark, source_dir, accuracy=10_000):
    """Approximate quartiles of panel volume per month, with the exact count."""
    panel = _sources(spark, source_dir).member_months.where(F.col("total_volume").isNotNull())
    probs = [0.25, 0.5, 0.75]
    per_month = panel.groupBy("period").agg(
        F.count("total_volume").alias("n"),
        F.percentile_approx("total_volume", probs, accuracy).alias("_q"),
    )
    entries = F.array(*[
        F.struct(F.lit(p).alias("p"), F.col("_q")[i].alias("value")) for i, p in enumerate(probs)
    ])
    return per_month.select("period", F.inline(entries), "n").select("period", "p", "n", "value")


def approx_distinct_buyers(spark, source_dir, relative_sd=0.002):
    """Approximate number of distinct buyers with counted lines per month."""
    lines = _sources(spark, source_dir).order_lines
    return lines.groupBy("period").agg(
        F.approx_count_distinct(
            F.when(F.col("on_order") == 1, F.col("buyer_id")), relative_sd
        ).alias("buyers")
    )


# ---------------------------------------------------------------- streaming


def streaming_order_rollup(spark, source_dir, state_path=None, checkpoint_path=None):
    """Stream order lines into per-order state, then roll up per buyer and month."""
    state = state_path or work_folder(spark, "order-state")
    checkpoint = checkpoint_path or work_folder(spark, "order-stream")
    query = rollups.start_order_rollup(spark, source_dir, state, checkpoint, table="order_lines")
    rollups.run_to_end(query)
    return rollups.order_rollup_from_state(spark, state).select("buyer_id", "period", "order_count", "volume")


def streaming_graduations(spark, source_dir, state_path=None, checkpoint_path=None):
    """Stream badge awards into running graduation counts per month."""
    state = state_path or work_folder(spark, "graduation-state")
    checkpoint = checkpoint_path or work_folder(spark, "graduation-stream")
    query = rollups.start_graduation_counts(spark, source_dir, state, checkpoint, table="badge_awards")
    rollups.run_to_end(query)
    return rollups.graduations_from_state(spark, state).select("month", "graduations", "awards")
