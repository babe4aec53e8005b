"""Covariate balance against a brute-force computation over the same match."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from cohortmatch.plans.comparisons import covariate_balance
from cohortmatch.plans.study import MatchedCohort, matched_cohort
from cohortmatch.sources.catalog import Sources

COVARIATES = ("volume", "recruits", "intent")


def brute_force(members: pd.DataFrame, pairs: pd.DataFrame) -> dict:
    out = {}
    for period, group in members.groupby("period"):
        used = set(pairs.loc[pairs["period"] == period, "control_id"])
        treated = group[group["arm"] == "treated"]
        pool = group[group["arm"] == "pool"]
        controls = pool[pool["member_id"].isin(used)]
        for c in COVARIATES:
            t, p, k = (x[c].astype(float) for x in (treated, pool, controls))

            def smd(other):
                spread = math.sqrt((t.var(ddof=1) + other.var(ddof=1)) / 2)
                return (t.mean() - other.mean()) / spread if spread > 0 else None

            out[(period, c)] = (len(t), len(p), len(k), t.mean(), p.mean(), k.mean(), smd(p), smd(k))
    return out


def close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_balance_equals_brute_force(spark, data_root):
    sources = Sources.at(spark, str(data_root / "sf0.01"))
    mc = matched_cohort(sources, [dt.date(2019, 4, 1), dt.date(2019, 5, 1)], "volume")
    expected = brute_force(mc.members.toPandas(), mc.pairs.toPandas())
    got = covariate_balance(mc, COVARIATES).collect()
    assert len(got) == len(expected)
    for r in got:
        want = expected[(r["period"], r["covariate"])]
        have = (r["treated"], r["pool"], r["controls"], r["treated_mean"], r["pool_mean"],
                r["control_mean"], r["smd_before"], r["smd_after"])
        assert have[:3] == want[:3]
        assert all(close(h, w) for h, w in zip(have[3:], want[3:])), (r, want)


def test_constant_covariate_has_no_standardised_difference(spark):
    # Made-up members: every participant and control has the same intent.
    members = spark.createDataFrame(
        [(dt.date(2019, 5, 1), i, arm, float(v), 0, 1, 0)
         for i, arm, v in [(1, "treated", 5), (2, "treated", 7), (3, "pool", 5), (4, "pool", 8),
                           (5, "pool", 100)]],
        "period date, member_id long, arm string, volume double, recruits long, intent int, "
        "enrolled int",
    ).withColumn("enrolled", (F.col("arm") == "treated").cast("int"))
    pairs = spark.createDataFrame(
        [(dt.date(2019, 5, 1), 1, 3, 1, 0.0), (dt.date(2019, 5, 1), 2, 4, 2, 1.0)],
        "period date, treated_id long, control_id long, match_order int, distance double",
    )
    rows = {r["covariate"]: r for r in covariate_balance(MatchedCohort(None, members, pairs, "volume"))
            .collect()}
    assert rows["intent"]["smd_before"] is None and rows["intent"]["smd_after"] is None
    assert rows["volume"]["controls"] == 2
    assert math.isclose(rows["volume"]["control_mean"], 6.5)


def test_match_workload_counts_cells(spark, data_root):
    from cohortmatch.operators.matching import match_workload

    sources = Sources.at(spark, str(data_root / "odd"))
    mc = matched_cohort(sources, dt.date(2019, 5, 1), "volume")
    members = mc.members.toPandas()
    got = match_workload(mc.members, ["volume"]).collect()
    assert len(got) == 1
    r = got[0]
    treated = members[members["arm"] == "treated"]
    pool = members[members["arm"] == "pool"]
    assert (r["treated"], r["pool"]) == (len(treated), len(pool))
    assert r["treated_vectors"] == treated["volume"].nunique()
    assert r["pool_cells"] == pool["volume"].nunique()
    assert r["largest_cell"] == pool["volume"].value_counts().max()


def test_effect_estimates_equal_brute_force(spark, data_root):
    from cohortmatch.plans.comparisons import effect_estimates, pair_outcome_differences

    sources = Sources.at(spark, str(data_root / "odd"))
    mc = matched_cohort(sources, [dt.date(2019, 4, 1), dt.date(2019, 5, 1)], "volume")
    diffs = pair_outcome_differences(mc, sources)
    pdf = diffs.toPandas()
    got = {(r["period"], r["outcome"]): r for r in effect_estimates(diffs).collect()}
    columns = {"next_volume": "next_volume_diff", "retained": "retained_diff",
               "lifetime_value": "lifetime_diff"}
    assert len(got) == 3 * pdf["period"].nunique()
    for (period, outcome), r in got.items():
        part = pdf[pdf["period"] == period]
        d = part[columns[outcome]].dropna().astype(float)
        assert r["pairs"] == len(d)
        assert close(r["mean_diff"], d.mean() if len(d) else None)
        sd = d.std(ddof=1) if len(d) > 1 else None
        assert close(r["sd_diff"], sd)
        if sd is not None:
            se = sd / math.sqrt(len(d))
            assert close(r["ci_low"], d.mean() - 1.959963984540054 * se)
        if outcome == "retained":
            assert r["treated_only"] == int(((part.treated_retained == 1) & (part.control_retained == 0)).sum())
            assert r["control_only"] == int(((part.treated_retained == 0) & (part.control_retained == 1)).sum())
        else:
            assert r["treated_only"] is None
