"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, once per pass over
the source.  A document's virtual finish time is the number of words its source
has given by then, divided by the source's target.  All queues are merged by
finish time and cut where the total budget is spent, so at every point of the
merged order each source has given its share.

Running sums over a hot source or over the whole corpus never meet in one task:
rows are cut into ranges of a uniform key, the totals of the ranges are summed
up first, and each range then sums its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cohortmatch.llm.words import WORD_PATTERN
from cohortmatch.session import work_folder

RANGE_ROWS = 20_000


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words of each source from ``source`` and ``source_size``, one row per source.

    Sources in code point order, null last, take the weights in turn and split
    ``share`` of all words by weight.  No target passes ``most`` times its
    source's size; what is over goes to the others by weight.
    """
    every = Window.orderBy(F.lit(0))
    ordered = sources.withColumn("__at", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("__at") % len(weights) + 1).cast("int"))
    weighted = ordered.withColumn("weight", weight).withColumn("__cap", F.col("source_size") * most)
    # A source is full at the water level cap / weight; the level rises until the budget is poured out.
    filled = Window.orderBy(F.col("__cap") / F.col("weight"), "__at")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighted.withColumn("__level", (share * F.sum("source_size").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                                             - F.coalesce(F.sum("__cap").over(before), F.lit(0.0)))
                                 / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    enough = F.when(F.col("__level") <= F.col("__cap") / F.col("weight"), F.col("__level"))
    level = F.first(enough, ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", "weight",
                         F.coalesce(F.least(F.col("__cap"), F.col("weight") * level), F.col("__cap")).alias("target"))


def _running_total(rows: DataFrame, value: str, group: list[str], uniform: Column, ranges: int, order: list[Column], into: str) -> DataFrame:
    """Sum of ``value`` over the rows of a group up to and including each row, in ``order``.

    ``uniform`` is a number from 0 to 1 that rises with the order.
    """
    cut = rows.withColumn("__range", F.least(F.floor(uniform * ranges), F.lit(ranges - 1)).cast("long"))
    totals = cut.groupBy(*group, "__range").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"__{g}") for g in group], F.col("__range").alias("__at"),
                            F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    same = F.col("__range") == F.col("__at")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"__{g}"))
    within = Window.partitionBy(*group, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (cut.withColumn("__own", F.sum(value).over(within)).join(offsets, same)
            .withColumn(into, F.col("__own") + F.col("__before"))
            .drop("__range", "__at", "__before", "__own", *[f"__{g}" for g in group]))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 1,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row of ``docs``: its key, source, size, source_size, target, copies and taken words.

    Null texts have size 0; null sources are one source; repeated keys are
    documents of their own.  Texts without words are taken as often as the
    merge reaches them.  Reruns agree: the shuffle depends on the keys alone.
    """
    spark: SparkSession = docs.sparkSession
    folder = work_folder(spark, "mix")
    docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), F.monotonically_increasing_id().alias("row"),
                F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")).write.parquet(folder)
    sized = spark.read.parquet(folder)
    rows, words = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(1, -(-rows // RANGE_ROWS))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    aimed = sized.join(sources.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    # The top 52 bits of a hash are uniform whatever the keys are.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "pass", "key", "size"), 12) / F.lit(float(1 << 52))
    queued = aimed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).withColumn("place", place)
    given = _running_total(queued, "size", ["source", "pass"], F.col("place"), ranges, [F.col(c) for c in ("place", "key", "row")], "given")
    finish = F.when(F.col("target") > 0, (F.col("given") + F.col("pass") * F.col("source_size")) / F.col("target")).otherwise(F.lit(0.0))
    timed = given.withColumn("finish", finish)
    merged = _running_total(timed, "size", [], F.col("finish") / (1 + F.col("finish")), 2 * most * ranges,
                            [F.col(c) for c in ("finish", "source", "key", "pass", "row")], "total")
    copies = F.count(F.when(F.col("total") <= share * words, 1))
    return (merged.groupBy("row", "key", "source", "size", "source_size", "target").agg(copies.alias("copies"))
            .select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def repeat_documents(docs: DataFrame, ledger: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the ledger of ``mix`` takes them.

    Rows that share a key are taken as often as the one taken most.
    """
    times = ledger.groupBy(F.col(key).alias("__key")).agg(F.max("copies").alias("__copies")).where("__copies > 0")
    repeated = docs.join(times, docs[key].eqNullSafe(F.col("__key")))
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*[docs[c] for c in docs.columns])
