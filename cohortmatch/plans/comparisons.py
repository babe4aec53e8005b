"""Comparisons of participants, matched controls and everyone else.

Group labels cross the enrolled and control flags: ``'1.0'`` participants,
``'0.1'`` matched controls and ``'0.0'`` the unmatched pool.  Outcomes are
next-month volume (the member's panel volume one calendar month later,
rounded), retention (next-month volume above zero) and lifetime value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.functions.columns import round_half_away, round_half_even
from cohortmatch.operators.arms import flag_controls, label_groups
from cohortmatch.operators.outcomes import lifetime_values, next_period_value
from cohortmatch.operators.stats import six_number_summary
from cohortmatch.plans.study import MatchedCohort
from cohortmatch.sources.catalog import Sources


def labelled_members(mc: MatchedCohort) -> DataFrame:
    """Distinct members with ``is_control`` from the match and their ``group``."""
    members = mc.members.withColumn("is_control", F.lit(0))
    return label_groups(flag_controls(members, mc.pairs))


def with_member_outcomes(df: DataFrame, sources: Sources, lifetime: bool = False) -> DataFrame:
    """Add ``next_volume`` (rounded, null without a next-month row) and ``retained``."""
    out = next_period_value(df, sources.member_months, output="_next")
    out = out.withColumn("next_volume", round_half_away("_next", 0).cast("double")).drop("_next")
    out = out.withColumn("retained", F.when(F.col("next_volume") > 0, 1).otherwise(0))
    if lifetime:
        out = lifetime_values(out.drop(*[c for c in ("lifetime_value", "lifetime_recruits",
                                                     "lifetime_intents") if c in out.columns]),
                              sources.lifetime).drop("found")
    return out


def volume_comparison(members: DataFrame, by: Sequence[str] = ("group",)) -> DataFrame:
    """Per group: members, mean volume, mean next-month volume and retention rate."""
    return members.groupBy(*by).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("volume").alias("mean_volume"),
        F.avg("next_volume").alias("mean_next_volume"),
        (F.sum("retained") / F.count(F.lit(1))).alias("retention_rate"),
    )


def pair_values(mc: MatchedCohort, columns: Sequence[str] = ("volume",)) -> DataFrame:
    """Pairs with treated and control values side by side (``treated_x``, ``control_x``)."""
    members = mc.members.select("period", "member_id", *columns)
    treated = members.select(
        "period", F.col("member_id").alias("treated_id"),
        *[F.col(c).alias(f"treated_{c}") for c in columns],
    )
    control = members.select(
        "period", F.col("member_id").alias("control_id"),
        *[F.col(c).alias(f"control_{c}") for c in columns],
    )
    return mc.pairs.join(treated, ["period", "treated_id"], "inner").join(
        control, ["period", "control_id"], "inner"
    )


def pair_differences(mc: MatchedCohort) -> DataFrame:
    """Per pair: treated and control first-month volume and their difference (2 places, halves to even)."""
    values = pair_values(mc, ["volume"])
    return values.select(
        "period", "treated_id", "control_id", "match_order",
        F.col("treated_volume"), F.col("control_volume"),
        round_half_even(F.col("treated_volume") - F.col("control_volume"), 2).alias("difference"),
    )


def match_quality(mc: MatchedCohort) -> DataFrame:
    """Six-number summary of the pair volume differences: the balance check."""
    return six_number_summary(pair_differences(mc), "difference")


def pair_outcome_differences(mc: MatchedCohort, sources: Sources) -> DataFrame:
    """Per pair: treated minus control next-month volume, retention and lifetime value."""
    members = with_member_outcomes(mc.members.select("period", "member_id"), sources, lifetime=True)
    cols = ["next_volume", "retained", "lifetime_value"]
    treated = members.select("period", F.col("member_id").alias("treated_id"),
                             *[F.col(c).alias(f"t_{c}") for c in cols])
    control = members.select("period", F.col("member_id").alias("control_id"),
                             *[F.col(c).alias(f"c_{c}") for c in cols])
    joined = mc.pairs.join(treated, ["period", "treated_id"], "inner").join(
        control, ["period", "control_id"], "inner"
    )
    return joined.select(
        "period", "treated_id", "control_id",
        (F.col("t_next_volume") - F.col("c_next_volume")).alias("next_volume_diff"),
        (F.col("t_retained") - F.col("c_retained")).cast("int").alias("retained_diff"),
        (F.col("t_lifetime_value") - F.col("c_lifetime_value")).alias("lifetime_diff"),
        F.col("t_retained").alias("treated_retained"),
        F.col("c_retained").alias("control_retained"),
    )


def matched_outcome_summary(mc: MatchedCohort, sources: Sources) -> DataFrame:
    """Per month: pairs, retention in each arm of the pairs and mean outcome gaps."""
    diffs = pair_outcome_differences(mc, sources)
    return diffs.groupBy("period").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("treated_retained").alias("treated_retention"),
        F.avg("control_retained").alias("control_retention"),
        F.avg("next_volume_diff").alias("mean_next_volume_diff"),
        F.avg("lifetime_diff").alias("mean_lifetime_diff"),
    )


def labelled_cohort_rows(mc: MatchedCohort) -> DataFrame:
    """Every cohort row (repeats kept) flagged by the match and labelled by group."""
    return label_groups(mc.flagged())


def covariate_balance(mc: MatchedCohort, covariates: Sequence[str] = ("volume", "recruits", "intent"),
                      by: Sequence[str] = ("period",)) -> DataFrame:
    """Per month and covariate: the standardised mean difference of participants
    against the whole pool (before matching) and against their matched controls.

    The difference of means is divided by ``sqrt((var_t + var_c) / 2)`` with
    sample variances (Rosenbaum and Rubin's balance measure); it is null when
    both groups are constant.  Members are unpivoted to one row per covariate,
    so one aggregation with a single shuffle covers every covariate.
    """
    members = labelled_members(mc)
    long = members.select(
        *by, "arm", "is_control",
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("value"))
            for c in covariates
        ])),
    )
    treated = F.col("arm") == "treated"
    pool = F.col("arm") == "pool"
    control = pool & (F.col("is_control") == 1)
    v = F.col("value")
    stats = long.groupBy(*by, "covariate").agg(
        F.sum(treated.cast("long")).alias("treated"),
        F.sum(pool.cast("long")).alias("pool"),
        F.sum(control.cast("long")).alias("controls"),
        F.avg(F.when(treated, v)).alias("treated_mean"),
        F.avg(F.when(pool, v)).alias("pool_mean"),
        F.avg(F.when(control, v)).alias("control_mean"),
        F.var_samp(F.when(treated, v)).alias("_vt"),
        F.var_samp(F.when(pool, v)).alias("_vp"),
        F.var_samp(F.when(control, v)).alias("_vc"),
    )

    def smd(other_mean: str, other_var: str):
        spread = F.sqrt((F.col("_vt") + F.col(other_var)) / F.lit(2.0))
        return F.try_divide(F.col("treated_mean") - F.col(other_mean),
                            F.when(spread > 0, spread))

    return stats.select(
        *by, "covariate", "treated", "pool", "controls", "treated_mean", "pool_mean",
        "control_mean", smd("pool_mean", "_vp").alias("smd_before"),
        smd("control_mean", "_vc").alias("smd_after"),
    )


# Two-sided 95% quantile of the standard normal distribution.
NORMAL_95 = 1.959963984540054


def effect_estimates(diffs: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Per group and outcome: the paired effect of the program with its uncertainty.

    ``diffs`` is :func:`pair_outcome_differences`.  For next-month volume,
    retention and lifetime value this gives the pairs with a difference, the
    mean and sample standard deviation of the paired differences, the
    standard error and a normal 95% interval (with few pairs a Student t
    interval would be wider; at cohort sizes in the thousands the two agree
    to the second decimal).  For retention it also gives
    the discordant pairs (only the participant retained, only the control
    retained), the counts McNemar's test compares.  One unpivot and one
    aggregation; no pair leaves its partition before the partial aggregates.
    """
    outcomes = {"next_volume": "next_volume_diff", "retained": "retained_diff",
                "lifetime_value": "lifetime_diff"}
    long = diffs.select(
        *by, "treated_retained", "control_retained",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("outcome"), F.col(col).cast("double").alias("diff"))
            for name, col in outcomes.items()
        ])),
    )
    retention = F.col("outcome") == "retained"
    stats = long.groupBy(*by, "outcome").agg(
        F.count("diff").alias("pairs"),
        F.avg("diff").alias("mean_diff"),
        F.stddev_samp("diff").alias("sd_diff"),
        F.sum(F.when(retention & (F.col("treated_retained") == 1) & (F.col("control_retained") == 0), 1)
              .otherwise(0)).cast("bigint").alias("treated_only"),
        F.sum(F.when(retention & (F.col("treated_retained") == 0) & (F.col("control_retained") == 1), 1)
              .otherwise(0)).cast("bigint").alias("control_only"),
    )
    se = F.col("sd_diff") / F.sqrt(F.col("pairs").cast("double"))
    return stats.select(
        *by, "outcome", "pairs", "mean_diff", "sd_diff", se.alias("std_error"),
        (F.col("mean_diff") - F.lit(NORMAL_95) * se).alias("ci_low"),
        (F.col("mean_diff") + F.lit(NORMAL_95) * se).alias("ci_high"),
        F.when(retention, F.col("treated_only")).alias("treated_only"),
        F.when(retention, F.col("control_only")).alias("control_only"),
    )


def weighted_effect(members: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Per outcome: participants against everyone else, weighted to be like them.

    ``members`` has ``enrolled``, ``propensity`` and the outcomes.  Others count with
    the odds of enrolling, so their mean is what participants would have reached
    without the program.  Members without an outcome are left out of it.
    """
    long = members.select("enrolled", "propensity", F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("value")) for o in outcomes])))
    joined, known = F.col("enrolled") == 1, F.col("value").isNotNull()
    weight = F.when(~joined & known, F.col("propensity") / (1 - F.col("propensity")))
    means = long.groupBy("outcome").agg(
        F.count(F.when(joined & known, 1)).alias("participants"), F.count(F.when(~joined & known, 1)).alias("others"),
        F.avg(F.when(joined, F.col("value"))).alias("participant_mean"), (F.sum(weight * F.col("value")) / F.sum(weight)).alias("weighted_mean"))
    return means.withColumn("effect", F.col("participant_mean") - F.col("weighted_mean"))


def match_comparison(mc: MatchedCohort, members: DataFrame) -> DataFrame:
    """One row for a match: its pairs, how far apart they are, and how each side fared.

    ``members`` has the covariates and outcomes of all members.  Without pairs
    the measures are null.
    """
    covariates, results = ("volume", "recruits", "intent"), ("retained", "next_volume")
    sides = [members.select("period", *[F.col(c).alias(f"{side}_{c}") for c in ("member_id", *covariates, *results)]) for side in ("treated", "control")]
    pairs = mc.pairs.select("period", F.col("treated_id").alias("treated_member_id"), F.col("control_id").alias("control_member_id"))
    joined = pairs.join(sides[0], ["period", "treated_member_id"]).join(sides[1], ["period", "control_member_id"])
    return joined.agg(
        F.count(F.lit(1)).alias("pairs"), *[F.avg(F.abs(F.col(f"treated_{c}") - F.col(f"control_{c}"))).alias(f"{c}_gap") for c in covariates],
        *[F.avg(f"{side}_{r}").alias(f"{side}_{'retention' if r == 'retained' else r}") for r in results for side in ("treated", "control")])
