"""Streaming rollups that stay exact however late rows arrive.

Order lines and badge awards arrive over time, and a line may belong to a
commission month that closed long ago, so no watermark may drop it.  Instead
of keeping running totals in a streaming state store (which, without a
watermark, would grow with every key ever seen) each micro-batch is
pre-aggregated on its own to the finest grain it needs (an order, or an
account in a month) and written as one partition of a Parquet table, keyed by
the batch id.  A batch therefore writes only as much as it read, whatever the
size of the history.  Dynamic partition overwrite makes a replayed batch
replace its own partition, and the streaming checkpoint makes sure no input
file is read twice, so a restart neither loses nor double-counts a line.  The
final per-month numbers are a batch rollup that first merges the partials of
each key across batches.

A long-running stream leaves one partition per micro-batch.  ``compact``
merges every batch up to a given id into one partition of a sibling table
(``<state_path>.compacted``, partitioned by ``upto``); readers take the newest
compaction plus only the batches after it, so old batch files are pruned at
the scan instead of re-read.  Compacting never deletes anything and rewriting
the same ``upto`` replaces only that partition, so a compaction that fails or
is repeated leaves the totals unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from cohortmatch.functions.columns import round_half_away
from cohortmatch.operators.cohort import GRADUATION_BADGE

ORDER_LINES_DDL = (
    "order_id bigint, buyer_id bigint, period date, unit_volume double, quantity bigint, "
    "on_order int, loaded_at timestamp"
)
BADGE_AWARDS_DDL = "account_id string, badge_id bigint, awarded_on date, channel string"
BATCH = "batch"
UPTO = "upto"

# Finest grain of each rollup's partials: the key columns and the additive measures.
ORDER_PARTIAL_DDL = "buyer_id bigint, period date, order_id bigint, order_volume double, lines bigint"
ORDER_KEYS, ORDER_SUMS = ("buyer_id", "period", "order_id"), ("order_volume", "lines")
AWARD_PARTIAL_DDL = "month date, account_id string, awards bigint"
AWARD_KEYS, AWARD_SUMS = ("month", "account_id"), ("awards",)


def write_partial(partial: DataFrame, state_path: str, batch_id: int) -> None:
    """Store one micro-batch's aggregate as partition ``batch=<batch_id>``.

    Rewriting the same batch id replaces only that partition, so a batch
    replayed after a failure leaves the table as a single run would.
    """
    (partial.withColumn(BATCH, F.lit(batch_id).cast("long")).write
     .partitionBy(BATCH).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(state_path))


def compacted_path(state_path: str) -> str:
    """Where the compactions of the partials at ``state_path`` are kept."""
    return state_path.rstrip("/") + ".compacted"


def _newest_compaction(spark: SparkSession, state_path: str, ddl: str):
    try:
        compactions = spark.read.schema(f"{ddl}, {UPTO} bigint").parquet(compacted_path(state_path))
        return compactions, compactions.agg(F.max(UPTO)).first()[0]
    except AnalysisException:
        return None, None


def read_partials(spark: SparkSession, state_path: str, ddl: str) -> DataFrame:
    """All stored partials: the newest compaction (as batch ``upto``) and the batches after it."""
    batches = spark.read.schema(f"{ddl}, {BATCH} bigint").parquet(state_path)
    compactions, newest = _newest_compaction(spark, state_path, ddl)
    if newest is None:
        return batches
    merged = compactions.where(F.col(UPTO) == newest).withColumnRenamed(UPTO, BATCH)
    return merged.unionByName(batches.where(F.col(BATCH) > newest))


def compact(spark: SparkSession, state_path: str, ddl: str, keys, sums,
            upto_batch: int | None = None) -> int | None:
    """Merge the partials of every batch up to ``upto_batch`` into one compaction.

    Only committed batches should be named; by default the newest stored batch
    is used.  Rows are summed per key, so the compaction holds at most one row
    per key however many batches touched it.  A batch already covered by the
    newest compaction writes nothing.  Returns the newest ``upto`` afterwards,
    or None when nothing is stored yet.
    """
    _, newest = _newest_compaction(spark, state_path, ddl)
    partials = read_partials(spark, state_path, ddl)
    if upto_batch is None:
        upto_batch = partials.agg(F.max(BATCH)).first()[0]
    if upto_batch is None or (newest is not None and upto_batch <= newest):
        return newest
    merged = (partials.where(F.col(BATCH) <= upto_batch).groupBy(*keys)
              .agg(*[F.sum(c).alias(c) for c in sums]))
    (merged.withColumn(UPTO, F.lit(upto_batch).cast("long")).write
     .partitionBy(UPTO).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(compacted_path(state_path)))
    return upto_batch


def compact_order_rollup(spark: SparkSession, state_path: str, upto_batch: int | None = None):
    """Compact the per-batch order totals written by ``start_order_rollup``."""
    return compact(spark, state_path, ORDER_PARTIAL_DDL, ORDER_KEYS, ORDER_SUMS, upto_batch)


def compact_graduation_counts(spark: SparkSession, state_path: str, upto_batch: int | None = None):
    """Compact the per-batch award counts written by ``start_graduation_counts``."""
    return compact(spark, state_path, AWARD_PARTIAL_DDL, AWARD_KEYS, AWARD_SUMS, upto_batch)


def _source(spark: SparkSession, folder: str, ddl: str, table: str | None,
            files_per_batch: int | None):
    reader = spark.readStream.schema(ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A table is one file, or a folder of part files that more are added to.  A plain path
    # must be a folder; a pattern may name either, and this one matches nothing else.
    return reader.parquet(folder if table is None else f"{folder.rstrip('/')}/{table}.parque[t]")


def start_order_rollup(spark: SparkSession, lines_folder: str, state_path: str,
                       checkpoint_path: str, table: str | None = None,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream order lines into per-batch order totals kept at ``state_path``.

    ``lines_folder`` holds Parquet files of order lines; with ``table`` the stream
    reads ``<table>.parquet`` inside it, which may be a file or a folder.  Lines are never dropped for
    lateness.
    """
    lines = _source(spark, lines_folder, ORDER_LINES_DDL, table, files_per_batch)
    counted = lines.where(F.col("on_order") == 1).select(
        "buyer_id", "period", "order_id", (F.col("unit_volume") * F.col("quantity")).alias("_v")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("buyer_id", "period", "order_id").agg(
            F.sum("_v").alias("order_volume"), F.count(F.lit(1)).alias("lines"),
        )
        write_partial(partial, state_path, batch_id)

    writer = counted.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def order_rollup_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Per buyer and month: order count and volume rounded once, from the batch partials.

    An order's lines can arrive in several batches, so partials are first
    merged per order; orders without an id are not counted, as in the batch job.
    """
    state = read_partials(spark, state_path, ORDER_PARTIAL_DDL)
    orders = state.groupBy(*ORDER_KEYS).agg(
        F.sum("order_volume").alias("order_volume")
    )
    return orders.groupBy("buyer_id", "period").agg(
        F.count("order_id").alias("order_count"),
        round_half_away(F.sum("order_volume"), 0).alias("volume"),
    )


def start_graduation_counts(spark: SparkSession, awards_folder: str, state_path: str,
                            checkpoint_path: str, table: str | None = None,
                            badge_id: int = GRADUATION_BADGE, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Stream badge awards into per-batch (month, account text) award counts at ``state_path``."""
    awards = _source(spark, awards_folder, BADGE_AWARDS_DDL, table, files_per_batch)
    graduations = awards.where(F.col("badge_id") == badge_id).select(
        F.trunc("awarded_on", "month").alias("month"), "account_id"
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy("month", "account_id").agg(F.count(F.lit(1)).alias("awards"))
        write_partial(partial, state_path, batch_id)

    writer = graduations.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def graduations_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Per month: distinct graduating account texts and award rows."""
    state = read_partials(spark, state_path, AWARD_PARTIAL_DDL)
    accounts = state.groupBy(*AWARD_KEYS).agg(F.sum("awards").alias("awards"))
    return accounts.groupBy("month").agg(
        F.count(F.lit(1)).alias("graduations"),
        F.sum("awards").cast("bigint").alias("awards"),
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a streaming query has consumed all available input, then stop it."""
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
