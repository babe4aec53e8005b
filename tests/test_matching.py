"""Greedy matching and nearest neighbours against sequential definitions."""

from __future__ import annotations

import random

import pytest

from cohortmatch.operators.matching import (
    InvalidMatchInput,
    PoolTooSmall,
    greedy_match,
    nearest_controls,
)
from reference_matching import greedy, nearest


def frame(spark, rows, d, group=None):
    cols = ", ".join(["member_id bigint"] + [f"x{i} double" for i in range(d)])
    if group is not None:
        cols = "grp int, " + cols
        data = [(g, i, *map(float, f)) for g, i, f in rows]
    else:
        data = [(i, *map(float, f)) for i, f in rows]
    return spark.createDataFrame(data, cols)


def run(spark, treated, pool, **kw):
    d = len((treated or pool)[0][1])
    t = frame(spark, treated, d) if treated else spark.createDataFrame(
        [], ", ".join(["member_id bigint"] + [f"x{i} double" for i in range(d)]))
    p = frame(spark, pool, d)
    out = greedy_match(t, p, [f"x{i}" for i in range(d)], **kw)
    return sorted((r.treated_id, r.control_id, r.match_order, r.distance) for r in out.collect())


GOLDEN = [
    # (treated values, pool values, expected control ids in treated order)
    ([100, 101], [101, 90], [1, 2]),            # greedy, not optimal
    ([101, 100], [101, 90], [1, 2]),            # order matters
    ([0, 1, 10], [0, 9, 30], [1, 2, 3]),        # a tentative hold is displaced
    ([0, 0, 0], [0, 5, 0, 7], [1, 3, 2]),       # a cell fills up
    ([10], [12, 8], [2]),                       # equal distances: smaller vector wins
]


@pytest.mark.parametrize("treated_values, pool_values, expected", GOLDEN)
def test_golden_cases(spark, treated_values, pool_values, expected):
    treated = [(i + 1, (v,)) for i, v in enumerate(treated_values)]
    pool = [(i + 1, (v,)) for i, v in enumerate(pool_values)]
    got = run(spark, treated, pool)
    assert [c for _, c, _, _ in got] == expected
    assert [o for _, _, o, _ in got] == list(range(1, len(expected) + 1))


def test_raw_features_pick_nearest_vector(spark):
    got = run(spark, [(1, (100, 1, 0))], [(1, (101, 0, 0)), (2, (150, 1, 0)), (3, (1100, 0, 4))])
    assert got[0][1] == 1
    assert got[0][3] == pytest.approx(2 ** 0.5)


def test_pool_too_small_raises(spark):
    with pytest.raises(PoolTooSmall):
        run(spark, [(1, (1.0,)), (2, (2.0,))], [(1, (1.0,))])


def test_no_treated_gives_no_pairs(spark):
    assert run(spark, [], [(1, (1.0,))]) == []


def test_repeated_ids_rejected(spark):
    with pytest.raises(InvalidMatchInput):
        run(spark, [(1, (1.0,)), (1, (2.0,))], [(1, (1.0,)), (2, (3.0,)), (3, (4.0,))])


def random_case(rng, n, extra, d, tie_heavy):
    def vec():
        if tie_heavy and rng.random() < 0.7:
            return tuple(float(rng.choice([0, 0, 0, 1, 2, 3, 5])) for _ in range(d))
        return tuple(round(rng.random() * 20, 2) for _ in range(d))
    ids = rng.sample(range(1, 10_000), 2 * n + extra)
    treated = [(ids[i], vec()) for i in range(n)]
    pool = [(ids[n + j], vec()) for j in range(n + extra)]
    return treated, pool


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_random_cases_equal_sequential_greedy(spark, seed):
    # Made-up random points with many ties; tiny buckets and lookahead exercise
    # the hot-group ranking, refills and delayed proposals.
    rng = random.Random(seed)
    treated, pool = random_case(rng, rng.randint(5, 30), rng.randint(0, 20), rng.choice([1, 2, 3]),
                                tie_heavy=True)
    got = run(spark, treated, pool, lookahead=rng.choice([1, 3]), rows_per_bucket=4)
    assert [(t, c) for t, c, _, _ in got] == sorted(greedy(treated, pool))


def test_equal_arms_give_a_permutation(spark):
    rng = random.Random(7)
    treated = [(i, (rng.random(), rng.random())) for i in range(1, 41)]
    pool = [(i, (rng.random(), rng.random())) for i in range(101, 141)]
    got = run(spark, treated, pool)
    assert sorted(c for _, c, _, _ in got) == list(range(101, 141))
    assert [(t, c) for t, c, _, _ in got] == sorted(greedy(treated, pool))


def test_groups_are_matched_independently(spark):
    treated = [(1, 1, (0.0,)), (2, 2, (0.0,))]
    pool = [(1, 10, (0.0,)), (2, 20, (5.0,)), (2, 21, (0.0,))]
    t = frame(spark, treated, 1, group=True)
    p = frame(spark, pool, 1, group=True)
    out = greedy_match(t, p, ["x0"], by=["grp"]).collect()
    assert sorted((r.grp, r.treated_id, r.control_id, r.match_order) for r in out) == [
        (1, 1, 10, 1), (2, 2, 21, 1)]


def test_nearest_controls_allow_reuse(spark):
    rng = random.Random(5)
    treated = [(i, (float(rng.choice([0, 1, 2, 10])), float(rng.randint(0, 2)))) for i in range(1, 9)]
    pool = [(i, (float(rng.choice([0, 1, 2, 3, 10])), float(rng.randint(0, 2)))) for i in range(50, 62)]
    t, p = frame(spark, treated, 2), frame(spark, pool, 2)
    got = sorted((r.treated_id, r.rank, r.control_id, round(r.distance, 9))
                 for r in nearest_controls(t, p, ["x0", "x1"], k=3).collect())
    expected = sorted((a, b, c, round(d, 9)) for a, b, c, d in nearest(treated, pool, 3))
    assert got == expected
