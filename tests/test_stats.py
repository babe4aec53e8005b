"""Group statistics against hand-checked values and brute force."""

from __future__ import annotations

import random
import statistics

import pytest

from cohortmatch.operators import stats

VALUES = [0, 0, 10, 20, 30, 40, 50, 60, 90, 500]


def frame(spark, values, group="g"):
    return spark.createDataFrame([(group, float(v) if v is not None else None) for v in values],
                                 "grp string, x double")


def test_describe_known_values(spark):
    row = stats.describe_by(frame(spark, VALUES), ["x"], ["grp"]).collect()[0]
    assert row.n == 10 and row.mean == pytest.approx(80)
    assert row.sd == pytest.approx(150.259036, abs=1e-6)
    assert row.se == pytest.approx(47.516079, abs=1e-6)
    assert row.median == pytest.approx(35)
    assert row.trimmed == pytest.approx(37.5)
    assert row.mad == pytest.approx(37.065)
    assert row.skew == pytest.approx(2.130632, abs=1e-6)
    assert row.kurtosis == pytest.approx(3.129528, abs=1e-6)
    assert (row.min, row.max, row.range) == (0, 500, 500)


def test_six_numbers_and_box(spark):
    six = stats.six_number_summary(frame(spark, VALUES + [None]), "x").collect()[0]
    assert (six.q1, six.median, six.q3, six.missing) == (12.5, 35.0, 57.5, 1)
    box = stats.boxplot_stats(frame(spark, VALUES), "x", ["grp"]).collect()[0]
    assert (box.lower_whisker, box.upper_whisker, box.outliers) == (0.0, 90.0, 1)
    outliers = stats.boxplot_outliers(frame(spark, VALUES), "x", ["grp"]).collect()
    assert [(r.x, r.side) for r in outliers] == [(500.0, "high")]


def test_constant_group_has_null_shape(spark):
    row = stats.describe_by(frame(spark, [3, 3, 3]), ["x"], ["grp"]).collect()[0]
    assert row.skew is None and row.kurtosis is None and row.sd == 0


def test_single_value_has_null_sd(spark):
    row = stats.describe_by(frame(spark, [3]), ["x"], ["grp"]).collect()[0]
    assert row.sd is None and row.se is None


def test_trimmed_mean_with_small_buckets_equals_brute_force(spark):
    rng = random.Random(4)
    values = [rng.choice([0, 0, 0, 1, 5, 9, 100]) for _ in range(57)]
    got = stats.trimmed_mean(frame(spark, values), "x", ["grp"], 0.1).collect()[0]
    ordered = sorted(values)
    cut = int(0.1 * len(values))
    assert got.trimmed_mean == pytest.approx(statistics.mean(ordered[cut:len(values) - cut]))


def test_trimmed_mean_with_one_value_in_most_rows(spark):
    # Made-up volumes: nine of ten rows are zero, as for members who bought nothing.
    values = [0.0] * 900 + [float(v) for v in range(1, 101)]
    got = stats.trimmed_mean(frame(spark, values), "x", ["grp"], 0.05)
    kept = sorted(values)[50:-50]
    assert got.collect()[0]["trimmed_mean"] == pytest.approx(sum(kept) / len(kept))
