"""Splitting a cohort into arms, flagging controls and stacking arms back.

A cohort can repeat a member (a repeated snapshot or award multiplies rows),
so the matcher works on *distinct* members; flags are then joined back onto
every cohort row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.functions.columns import group_label
from cohortmatch.operators.ranking import row_index

TREATED, PARTIAL, POOL, CONTROL = "treated", "partial", "pool", "control"
MEMBER_FEATURES = ("volume", "recruits", "intent")


def distinct_members(cohort: DataFrame, by: Sequence[str] = ("period",),
                     extra: Sequence[str] = ("tasks_completed",)) -> DataFrame:
    """One row per member (and ``by`` group) with enrolment and matching covariates.

    Repeated cohort rows of a member carry the same panel values; the
    largest completed-task count is kept when snapshots disagree.
    """
    keys = [*by, "member_id"]
    aggs = [
        F.max("enrolled").alias("enrolled"),
        *[F.max(c).alias(c) for c in MEMBER_FEATURES],
        *[F.max(c).alias(c) for c in extra],
    ]
    return cohort.groupBy(*keys).agg(*aggs)


def arm_column(min_tasks: int | None = None):
    """``treated``/``pool`` by enrolment; with ``min_tasks``, enrolled members below it
    (or with no task count) are ``partial``."""
    enrolled = F.col("enrolled") == 1
    if min_tasks is None:
        return F.when(enrolled, F.lit(TREATED)).otherwise(F.lit(POOL))
    full = enrolled & (F.col("tasks_completed") >= min_tasks)
    return (
        F.when(full, F.lit(TREATED))
        .when(enrolled, F.lit(PARTIAL))
        .otherwise(F.lit(POOL))
    )


def with_arms(members: DataFrame, min_tasks: int | None = None) -> DataFrame:
    return members.withColumn("arm", arm_column(min_tasks))


def flag_controls(cohort: DataFrame, pairs: DataFrame, by: Sequence[str] = ("period",)) -> DataFrame:
    """Set ``is_control`` to 1 on cohort rows of matched controls, 0 on all others."""
    controls = pairs.select(*by, F.col("control_id").alias("member_id")).distinct() \
        .withColumn("_is_control", F.lit(1))
    columns = cohort.columns
    flagged = cohort.join(controls, [*by, "member_id"], "left").withColumn(
        "is_control", F.coalesce(F.col("_is_control"), F.lit(0)).cast("int")
    )
    return flagged.select(*columns)


def label_groups(df: DataFrame) -> DataFrame:
    """Add ``group``: '1.0' enrolled, '0.1' matched control, '0.0' unmatched pool."""
    return df.withColumn("group", group_label("enrolled", "is_control"))


def arm_positions(members: DataFrame, by: Sequence[str] = ("arm",)) -> DataFrame:
    """Position 1..n of each member within its arm by ascending member_id, gap-free."""
    return row_index(members, "member_id", list(by), output="position")


def preview(members: DataFrame, n: int = 6, by: Sequence[str] = ("arm",)) -> DataFrame:
    """The ``n`` smallest member_ids of each arm (a bounded top-n per arm)."""
    return arm_positions(members, by).where(F.col("position") <= n)


def union_arms(*frames: DataFrame) -> DataFrame:
    """Stack arms by column name, keeping duplicates."""
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame, allowMissingColumns=True)
    return result
