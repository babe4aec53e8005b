"""Totals over everyone below a sponsor, through all levels of sponsorship.

Listing every pair of sponsor and member would take as many rows as all levels
together.  Instead each person keeps one row, which looks twice as far up in every
round: after k rounds it knows its sponsor 2**k levels above, and the totals of
fewer than 2**k levels below.  A chain of a thousand levels takes ten rounds.

Sponsorship that runs in a loop is cut first.  Rounds of the same kind find who is
in a loop: only they are still reached from arbitrarily far below.  Members of a loop
then each add the teams of all others in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.session import stored


def _loop_members(links: DataFrame) -> DataFrame:
    """Everyone in a loop, as ``id``; ``links`` has ``id`` and ``up``, the one sponsor of each."""
    far, before = links, None
    while True:
        state = far.agg(F.count(F.lit(1)), F.count_distinct("up")).first()
        # While any chain goes on, its next part ends in each round, so equal counts mean that only loops are left.
        if state == before or not state[0]:
            return far.select(F.col("up").alias("id")).distinct()
        before = state
        above = far.select(F.col("id").alias("up"), F.col("up").alias("_further"))
        far = stored(far.join(above, "up").select("id", F.col("_further").alias("up")), "sponsor-loops")


def downline_totals(members: DataFrame, measures: DataFrame, names: list[str]) -> DataFrame:
    """Per sponsor with a team: ``direct``, ``downline``, ``levels`` and the sum of each measure below them.

    ``members`` has unique ``member_id`` and ``sponsor_id``; ``measures`` has at most one
    row per ``member_id``, and what is missing adds 0.  ``levels`` is the number of
    steps from the furthest member, each counted at its first arrival.  Sponsors need no row
    of their own.  In a loop everyone is below everyone else, but never below
    themselves.
    """
    own = members.join(measures, "member_id", "left").select(
        F.col("member_id").alias("id"), F.when(F.col("sponsor_id") != F.col("member_id"), F.col("sponsor_id")).alias("up"),
        F.lit(1).cast("long").alias("_one"), *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    sums = ["_one", *names]
    absent = own.select(F.col("up").alias("id")).where("id is not null").distinct().join(own.select("id"), "id", "left_anti")
    people = stored(own.unionByName(absent, allowMissingColumns=True).fillna(0, sums), "sponsor-people")
    looped = stored(_loop_members(people.select("id", "up").where("up is not null")), "sponsor-loops")

    cut = people.join(looped.withColumn("_looped", F.lit(True)), "id", "left")
    # "_own" is what a person adds to those above, "_all" what lies below so far.
    state = stored(cut.select("id", F.when(F.col("_looped").isNull(), F.col("up")).alias("up"), *[F.col(s).alias(f"{s}_own") for s in sums],
                              *[F.lit(0).cast(dict(people.dtypes)[s]).alias(f"{s}_all") for s in sums], F.lit(0).cast("long").alias("levels")), "sponsor-totals")
    step = 1
    while not state.where("up is not null").isEmpty():
        reached = state.where("up is not null").groupBy(F.col("up").alias("id")).agg(
            *[F.sum(F.col(f"{s}_own") + F.col(f"{s}_all")).alias(f"_{s}") for s in sums], (F.max("levels") + step).alias("_levels"))
        above = state.select(F.col("id").alias("_at"), F.col("up").alias("_further"))
        # Whoever has nobody further up stays at their own id: null keys would all meet in one task.
        further = (F.coalesce("up", "id") == F.col("_at")) & F.col("up").isNotNull()
        state = stored(state.join(reached, "id", "left").join(above, further, "left").select(
            "id", F.col("_further").alias("up"), *[f"{s}_own" for s in sums],
            *[(F.col(f"{s}_all") + F.coalesce(f"_{s}", F.lit(0))).alias(f"{s}_all") for s in sums],
            F.greatest("levels", F.coalesce("_levels", F.lit(0))).alias("levels")), "sponsor-totals")
        step *= 2

    totals = state.select("id", *[F.col(f"{s}_all").alias(s) for s in sums], "levels")
    teams = state.join(looped, "id").select(F.col("id").alias("_from"), *[(F.col(f"{s}_own") + F.col(f"{s}_all")).alias(s) for s in sums], "levels")
    around = people.select("id", "up").join(looped, "id")
    walk, distance = teams.join(around.withColumnRenamed("id", "_from"), "_from"), 1
    while not walk.isEmpty():
        # Each team in a loop goes once around and stops before its own head.
        walk = stored(walk.where("up <> _from"), "sponsor-loops")
        totals = totals.unionByName(walk.select(F.col("up").alias("id"), *sums, (F.col("levels") + distance).alias("levels")))
        walk = walk.withColumnRenamed("up", "id").join(around, "id").drop("id")
        distance += 1
    direct = people.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("direct"))
    below = totals.groupBy("id").agg(*[F.sum(s).alias(s) for s in sums], F.max("levels").alias("levels")).where("_one > 0")
    return below.join(direct, "id").select(F.col("id").alias("sponsor_id"), "direct", F.col("_one").alias("downline"), F.col("levels").cast("int").alias("levels"), *names)
