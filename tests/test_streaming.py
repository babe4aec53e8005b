"""Streaming rollups resume without double counting and equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortmatch.operators.cohort import monthly_order_rollup
from cohortmatch.sources.catalog import Sources
from cohortmatch.streaming import rollups


def test_order_rollup_resumes_and_equals_batch(spark, data_root):
    source = str(data_root / "sf0.001")
    lines = spark.read.parquet(f"{source}/order_lines.parquet")
    work = tempfile.mkdtemp(prefix="cohortmatch-stream-")
    incoming = os.path.join(work, "incoming")
    months = sorted(r[0] for r in lines.select(F.trunc("loaded_at", "month")).distinct().collect())
    half = len(months) // 2
    state, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")

    def land(batch_months, tag):
        # Lines arrive in files by the month they were loaded.
        part = lines.where(F.trunc("loaded_at", "month").isin(batch_months))
        part.write.parquet(os.path.join(incoming, tag))

    land(months[:half], "a")
    arrivals = os.path.join(incoming, "*")
    rollups.run_to_end(rollups.start_order_rollup(spark, arrivals, state, checkpoint))
    land(months[half:], "b")
    # Restarting from the checkpoint reads only the new files.
    rollups.run_to_end(rollups.start_order_rollup(spark, arrivals, state, checkpoint))
    got = sorted(tuple(r) for r in rollups.order_rollup_from_state(spark, state).collect())
    expected = sorted(tuple(r) for r in monthly_order_rollup(Sources.at(spark, source)).collect())
    assert got == expected


def test_graduations_count_distinct_texts(spark, data_root):
    source = str(data_root / "sf0.01")
    work = tempfile.mkdtemp(prefix="cohortmatch-stream-")
    state, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")
    rollups.run_to_end(rollups.start_graduation_counts(spark, source, state, checkpoint,
                                                       table="badge_awards"))
    got = {r.month: (r.graduations, r.awards) for r in rollups.graduations_from_state(spark, state).collect()}
    awards = spark.read.parquet(f"{source}/badge_awards.parquet").where(F.col("badge_id") == 18320)
    expected = {r.month: (r.g, r.a) for r in awards.groupBy(F.trunc("awarded_on", "month").alias("month")).agg(
        F.count_distinct("account_id").alias("g"), F.count(F.lit(1)).alias("a")).collect()}
    assert got == expected


def test_split_order_and_replayed_batch_count_once(spark):
    # Made-up order lines: order 7 has one line in each batch, one of them
    # arriving months late; order ids may be null (retail lines).
    import datetime as dt

    work = tempfile.mkdtemp(prefix="cohortmatch-stream-")
    state = os.path.join(work, "state")
    schema = "buyer_id bigint, period date, order_id bigint, _v double"
    may = dt.date(2019, 5, 1)
    first = spark.createDataFrame([(1, may, 7, 2.5), (1, may, None, 4.0), (2, may, 8, 1.25)], schema)
    late = spark.createDataFrame([(1, may, 7, 0.75)], schema)

    def partial(batch):
        return batch.groupBy("buyer_id", "period", "order_id").agg(
            F.sum("_v").alias("order_volume"), F.count(F.lit(1)).alias("lines"))

    rollups.write_partial(partial(first), state, 0)
    rollups.write_partial(partial(late), state, 1)
    rollups.write_partial(partial(late), state, 1)  # the same batch replayed after a failure
    got = {(r.buyer_id, r.order_count, r.volume)
           for r in rollups.order_rollup_from_state(spark, state).collect()}
    # Buyer 1: order 7 (2.5 + 0.75) and the id-less line; only order 7 is counted.
    assert got == {(1, 1, 7.0), (2, 1, 1.0)}


def test_compaction_keeps_totals_and_is_idempotent(spark):
    # Made-up award partials over four batches; account "a" appears in three of them.
    import datetime as dt

    work = tempfile.mkdtemp(prefix="cohortmatch-stream-")
    state = os.path.join(work, "state")
    schema = "month date, account_id string, awards bigint"
    jan, feb = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    batches = [
        [(jan, "a", 1), (jan, "b", 2)],
        [(jan, "a", 3), (feb, None, 1)],
        [(feb, "a", 1)],
        [(jan, "a", 5), (feb, "c", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        rollups.write_partial(spark.createDataFrame(rows, schema), state, batch_id)

    def totals():
        return sorted(tuple(r) for r in rollups.graduations_from_state(spark, state).collect())

    before = totals()
    assert before == [(jan, 2, 11), (feb, 3, 3)]
    assert rollups.compact_graduation_counts(spark, state, upto_batch=1) == 1
    assert totals() == before
    # A repeat, or an older batch id, writes nothing and keeps the newest compaction.
    assert rollups.compact_graduation_counts(spark, state, upto_batch=0) == 1
    assert rollups.compact_graduation_counts(spark, state) == 3
    assert rollups.compact_graduation_counts(spark, state) == 3
    assert totals() == before
    newest = spark.read.parquet(rollups.compacted_path(state)).where(F.col("upto") == 3)
    # One row per key in the newest compaction.
    assert newest.count() == newest.select("month", "account_id").distinct().count() == 5
    # A batch after the compaction is still read.
    rollups.write_partial(spark.createDataFrame([(feb, "d", 2)], schema), state, 4)
    assert totals() == [(jan, 2, 11), (feb, 4, 5)]


def test_table_stored_as_folder_and_added_file(spark, data_root):
    lines = spark.read.parquet(str(data_root / "sf0.001" / "order_lines.parquet"))
    work = tempfile.mkdtemp(prefix="cohortmatch-stream-")
    table, state, checkpoint = (os.path.join(work, n) for n in ("order_lines.parquet", "state", "checkpoint"))
    late = F.month("period") > 6
    for part in (lines.where(~late), lines.where(late)):
        part.repartition(2).write.mode("append").parquet(table)
        rollups.run_to_end(rollups.start_order_rollup(spark, work, state, checkpoint, table="order_lines"))
    got = sorted(tuple(r) for r in rollups.order_rollup_from_state(spark, state).collect())
    whole = Sources.at(spark, str(data_root / "sf0.001"))
    assert got == sorted(tuple(r) for r in monthly_order_rollup(whole).collect())
