"""Bucketed row numbers equal a plain window, whatever the bucket size."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortmatch.operators.ranking import rank_by_dense_order, row_index


def test_row_index_with_hot_group(spark):
    rng = random.Random(2)
    # One made-up group holds most rows, as the zero-volume members do.
    data = [("hot" if rng.random() < 0.7 else rng.choice(["a", "b"]), i) for i in rng.sample(range(10**6), 300)]
    df = spark.createDataFrame(data, "arm string, member_id bigint")
    got = row_index(df, "member_id", ["arm"], buckets=43)
    plain = df.withColumn("expected", F.row_number().over(Window.partitionBy("arm").orderBy("member_id")))
    joined = got.join(plain, ["arm", "member_id"])
    assert joined.where(F.col("position") != F.col("expected")).count() == 0
    assert joined.count() == 300


def test_rank_by_dense_order(spark):
    data = [(c, o) for o in range(1, 101) for c in ([1] if o % 3 else [2])]
    df = spark.createDataFrame(data, "cell long, ord long")
    got = rank_by_dense_order(df, ["cell"], "ord", output="pos", width=4)
    plain = df.withColumn("expected", F.row_number().over(Window.partitionBy("cell").orderBy("ord")))
    assert got.join(plain, ["cell", "ord"]).where(F.col("pos") != F.col("expected")).count() == 0


def test_row_index_keeps_rows_without_an_order_value_or_group(spark):
    df = spark.createDataFrame([("a", 3), ("a", None), ("a", 1), (None, 2), (None, None)], "arm string, v int")
    for buckets in (1, 2, 8):
        rows = row_index(df, "v", ["arm"], buckets=buckets).collect()
        got = sorted((r["arm"] or "", r["position"], r["v"]) for r in rows)
        assert got == [("", 1, None), ("", 2, 2), ("a", 1, None), ("a", 2, 1), ("a", 3, 3)]
