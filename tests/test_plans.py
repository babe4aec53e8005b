"""Plan shapes: what the physical plans of the jobs must never contain.

A plan that pairs every row with every row, runs Python per row, or numbers
rows in one unpartitioned window would not survive a large cluster, whatever
it returns on small tables.  Plans are read through ``explain``.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cohortmatch.plans import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    "build_cohort", "monthly_order_rollup", "next_month_volume", "backfill_retention",
    "backfill_lifetime", "recruit_rollup", "nearest_controls_k", "describe_groups", "trimmed_means",
    "boxplot_outliers", "cohort_balance_by_covariate", "match_workload", "validate_sources",
    "volume_at_close", "arm_row_index",
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators fed straight from a single-partition exchange."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if re.search(r"\bWindow \[", line):
            below = " ".join(lines[i + 1:i + 3])
            if "Exchange SinglePartition" in below:
                found.append(line.strip())
    return found


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_forbidden_operators(spark, data_root, name):
    plan = physical_plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert [op for op in FORBIDDEN if op in plan] == []
    assert unpartitioned_windows(plan) == []


def test_cohort_filters_and_columns_reach_the_scans(spark, data_root):
    plan = physical_plan(jobs.build_cohort(spark, str(data_root / "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    panel = [s for s in scans if "member_months.parquet" in s]
    assert panel and all("EqualTo(period,2019-05-01)" in s or "In(period" in s for s in panel)
    lines = [s for s in scans if "order_lines.parquet" in s]
    assert lines and all("EqualTo(on_order,1)" in s for s in lines)
    # The order-line scan reads only the columns the rollup needs.
    assert all("loaded_at" not in s.split("ReadSchema:")[1] for s in lines)


def test_detector_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(100).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(physical_plan(df)) != []
    keyed = spark.range(100).withColumn(
        "n", F.row_number().over(Window.partitionBy(F.col("id") % 7).orderBy("id")))
    assert unpartitioned_windows(physical_plan(keyed)) == []
