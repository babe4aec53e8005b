"""Composed study steps: cohort, arms, matching variants and flagged cohorts.

A *variant* names the features and the split used to pick controls:

* ``volume``: first-month volume; treated are enrolled members.
* ``raw``: volume, recruits and intent, unscaled.
* ``scaled``: volume, intent and recruits, each min-max scaled over the
  whole cohort before the split.
* ``strict``: volume; treated need at least ``min_tasks`` completed tasks,
  and enrolled members below that (partial) are neither treated nor pool.
* ``propensity``: the fitted probability of enrolling (see
  :mod:`cohortmatch.operators.propensity`).

Every step accepts one month or a list of months; months are matched
independently but in the same distributed rounds (``by=period``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.operators.arms import (
    POOL,
    TREATED,
    distinct_members,
    flag_controls,
    with_arms,
)
from cohortmatch.operators.cohort import CohortSpec, build_cohort
from cohortmatch.operators.matching import greedy_match
from cohortmatch.operators.scaling import minmax_scale
from cohortmatch.sources.catalog import Sources

VARIANT_FEATURES: dict[str, tuple[str, ...]] = {
    "volume": ("volume",),
    "raw": ("volume", "recruits", "intent"),
    "scaled": ("volume_scaled", "intent_scaled", "recruits_scaled"),
    "strict": ("volume",),
    "propensity": ("propensity",),
}
SCALED_COLUMNS = ("volume", "intent", "recruits")
DEFAULT_MIN_TASKS = 8


@dataclass
class MatchedCohort:
    """A cohort with its distinct members (and arms) and the pairs of one match."""

    cohort: DataFrame
    members: DataFrame
    pairs: DataFrame
    variant: str
    rounds: int = 0

    def flagged(self) -> DataFrame:
        """The cohort rows with ``is_control`` set from the pairs."""
        return flag_controls(self.cohort, self.pairs)


def cohort_members(cohort: DataFrame, variant: str = "volume",
                   min_tasks: int = DEFAULT_MIN_TASKS) -> DataFrame:
    """Distinct members per period with their ``arm`` and the variant's features."""
    members = distinct_members(cohort)
    if variant == "scaled":
        scaled = minmax_scale(cohort, SCALED_COLUMNS, by=["period"]).groupBy("period", "member_id").agg(
            *[F.max(f"{c}_scaled").alias(f"{c}_scaled") for c in SCALED_COLUMNS]
        )
        members = members.join(scaled, ["period", "member_id"], "inner")
    if variant == "propensity":
        from cohortmatch.operators.propensity import fit_propensity

        members = fit_propensity(members, by=["period"])
    return with_arms(members, min_tasks if variant == "strict" else None)


def match_members(members: DataFrame, variant: str = "volume", with_rounds: bool = False):
    """Greedy one-to-one matching of the treated arm to the pool, per period."""
    features = list(VARIANT_FEATURES[variant])
    treated = members.where(F.col("arm") == TREATED)
    pool = members.where(F.col("arm") == POOL)
    return greedy_match(treated, pool, features, id_col="member_id", by=["period"],
                        with_rounds=with_rounds)


def matched_cohort(sources: Sources, month, variant: str = "volume",
                   spec: CohortSpec = CohortSpec(), min_tasks: int = DEFAULT_MIN_TASKS,
                   snapshot_day=None) -> MatchedCohort:
    """Build the cohort of ``month`` (one or many), split it and match it."""
    return match_cohort(build_cohort(sources, month, snapshot_day, spec).cache(), variant, min_tasks)


def match_cohort(cohort: DataFrame, variant: str = "volume", min_tasks: int = DEFAULT_MIN_TASKS) -> MatchedCohort:
    """Split a cohort that is already built and match it."""
    members = cohort_members(cohort, variant, min_tasks).cache()
    pairs, rounds = match_members(members, variant, with_rounds=True)
    return MatchedCohort(cohort, members, pairs.cache(), variant, rounds)
