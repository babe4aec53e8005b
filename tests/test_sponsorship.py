"""Totals below each sponsor against a search from member to sponsor."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from cohortmatch.operators import sponsorship
from cohortmatch.operators.sponsorship import downline_totals


def brute_force(sponsor, value):
    teams = {}
    for member in sponsor:
        at, seen, steps = sponsor[member], {member}, 1
        while at is not None and at not in seen:
            teams.setdefault(at, []).append((member, steps))
            seen.add(at)
            at, steps = sponsor.get(at), steps + 1
    return sorted((s, sum(n == 1 for _, n in team), len(team), max(n for _, n in team), sum(value.get(m, 0.0) for m, _ in team)) for s, team in teams.items())


def made_up(kind):
    rng = random.Random(kind)
    if kind == "chain":
        return {i: i + 1 if i < 150 else None for i in range(1, 151)}
    if kind == "loops":
        # A member who sponsors themselves, loops of two and five with teams below, and a sponsor without a row.
        links = {1: 1, 2: 3, 3: 2, 4: 5, 5: 6, 6: 7, 7: 8, 8: 4, 9: 2, 10: 9, 11: 5, 12: 11, 13: 12, 14: 1, 15: 999, 16: None}
        return links | {i: i - 1 for i in range(20, 30)} | {19: 6}
    return {i: rng.choice([None, 1, rng.randrange(1, 200)]) for i in range(1, 200)}


@pytest.mark.parametrize("kind", ["chain", "loops", "random"])
def test_equals_search(spark, kind):
    sponsor = made_up(kind)
    value = {i: i / 4 for i in sponsor if i % 3}
    members = spark.createDataFrame(list(sponsor.items()), "member_id long, sponsor_id long")
    got = downline_totals(members, spark.createDataFrame(list(value.items()), "member_id long, volume double"), ["volume"])
    assert sorted(map(tuple, got.collect())) == brute_force(sponsor, value)


def test_nobody_has_a_sponsor(spark):
    members = spark.createDataFrame([(1, None), (2, 2)], "member_id long, sponsor_id long")
    assert downline_totals(members, spark.createDataFrame([], "member_id long, volume double"), ["volume"]).count() == 0


def test_people_without_a_further_sponsor_are_spread_over_tasks(spark, monkeypatch):
    written, store = [], sponsorship.stored

    def noted(rows, purpose):
        out = store(rows, purpose)
        written.extend([out] if purpose == "sponsor-totals" else [])
        return out

    monkeypatch.setattr(sponsorship, "stored", noted)
    members = spark.createDataFrame([(i, i + 1 if i < 10 else None) for i in range(1, 2000)], "member_id long, sponsor_id long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        downline_totals(members, spark.createDataFrame([], "member_id long, volume double"), ["volume"])
        held = [r["count"] for r in written[-1].groupBy(F.col("_metadata.file_name")).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(held) == 1999 and max(held) < 1000
