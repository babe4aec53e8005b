"""Covariate ranges and min-max scaling, fitted over a whole cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: its minimum, maximum and span over the whole frame.

    A single aggregation pass; an empty frame gives nulls.
    """
    stats = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"min_{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"max_{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("covariate"),
            F.col(f"min_{i}").alias("min"),
            F.col(f"max_{i}").alias("max"),
            (F.col(f"max_{i}") - F.col(f"min_{i}")).alias("span"),
        )
        for i, c in enumerate(columns)
    ])
    return stats.select(F.inline(rows))


def minmax_scale(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                 suffix: str = "_scaled") -> DataFrame:
    """Add ``(x - min) / (max - min)`` per column, fitted over all rows (of each ``by`` group).

    A constant column scales to 0, so it adds nothing to a distance.  The
    fitted ranges are one row per group and are broadcast back.
    """
    keys = list(by)
    ranges = df.groupBy(*keys).agg(
        *[F.min(F.col(c).cast("double")).alias(f"_min_{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"_max_{i}") for i, c in enumerate(columns)],
    )
    if keys:
        joined = df.join(F.broadcast(ranges), keys, "inner")
    else:
        joined = df.withColumn("_one", F.lit(1)).join(
            F.broadcast(ranges.withColumn("_one", F.lit(1))), "_one", "inner"
        ).drop("_one")
    scaled = {}
    for i, c in enumerate(columns):
        low, high = F.col(f"_min_{i}"), F.col(f"_max_{i}")
        scaled[f"{c}{suffix}"] = F.when(high == low, F.lit(0.0)).otherwise(
            (F.col(c).cast("double") - low) / (high - low)
        )
    drop = [f"_min_{i}" for i in range(len(columns))] + [f"_max_{i}" for i in range(len(columns))]
    return joined.withColumns(scaled).drop(*drop)
