"""Row numbers within groups that may be very large.

``row_number().over(Window.partitionBy(g).orderBy(x))`` sends a whole group to
one task.  When one group holds a third of all rows (the zero-volume members,
one hot cell of the matcher) that task has to sort the third alone.  Here the
order column is first cut into buckets; rows are numbered inside each (group,
bucket) and shifted by the row counts of the earlier buckets of their group,
which come from a small aggregated table.  Inputs of every size take this path.
Rows without an order value come first, as they do in an ascending sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.session import stored

# Largest number of rows numbered by one window task, where the caller knows how many there are.
ROWS_PER_BUCKET = 1_000_000


def _numbered(df: DataFrame, by: Sequence[str], order: Sequence[str | Column],
              bucket: Column, output: str) -> DataFrame:
    keys = [*by, "_bucket"]
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    inner = Window.partitionBy(*keys).orderBy(*order)
    return (
        tagged.join(offsets, same, "inner")
        .withColumn(output, F.col("_offset") + F.row_number().over(inner))
        .drop("_bucket", "_offset", *[f"_of_{k}" for k in keys])
    )


def rank_by_dense_order(df: DataFrame, by: Sequence[str], order_col: str,
                        output: str = "position", width: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number rows 1..n within ``by`` by ``order_col``, a positive integer column.

    Suited to an order column that is already a dense position (1..n within
    some coarser group): buckets of ``width`` consecutive values each hold at
    most ``width`` rows, with no sampling pass.
    """
    bucket = F.coalesce(F.floor((F.col(order_col) - F.lit(1)) / F.lit(width)), F.lit(-1)).cast("long")
    return _numbered(df, by, [F.col(order_col)], bucket, output)


def latest_mark(rows: DataFrame, marks: DataFrame, by: Sequence[str], at: str, value: str,
                width: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``value`` of the last mark at or before each row's position ``at`` (1, 2, ...) within ``by``.

    ``marks`` has ``by``, ``at`` and ``value``, which never falls from one mark to the
    next.  Rows and marks are put in order together, in buckets of ``width``
    positions, so a mark that covers very many rows is still one row.
    """
    bucket = F.floor((F.col(at) - 1) / F.lit(width)).alias("_bucket")
    keys = [*by, "_bucket"]
    points = marks.select(*by, at, F.col(value).alias("_mark"), F.lit(False).alias("_is_row"))
    both = rows.withColumns({"_mark": F.lit(None).cast(dict(marks.dtypes)[value]), "_is_row": F.lit(True)}).unionByName(
        points, allowMissingColumns=True).select("*", bucket)
    upto = Window.partitionBy(*keys).orderBy(at, "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy(*keys).agg(F.max("_mark").alias("_highest")).select(*keys, F.max("_highest").over(earlier).alias("_carried"))
    placed = both.withColumn("_own", F.max("_mark").over(upto)).where("_is_row").join(carried, keys)
    return placed.withColumn(value, F.coalesce("_own", "_carried")).select(*rows.columns, value)


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Distinct values of each group with ``rows``, the rows ``before`` them in order, and the group's ``total``.

    Nulls are left out.  Values are put in order in buckets, whose bounds are
    approximate quantiles, so no task holds all values of a group.  With
    ``weight`` a row stands for that many.
    """
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = stored(df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("value")).agg(rows.alias("rows")), "value-counts")
    bucketed = _bucketed(counts, "value", int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [*by, "_order_bucket"]
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_order_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = bucketed.groupBy(*keys).agg(F.sum("rows").alias("_sum")).select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_sum").over(group).alias("total"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    upto = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = bucketed.withColumn("_upto", F.sum("rows").over(upto)).join(sums, same)
    return placed.select(*by, "value", "rows", (F.col("_earlier") + F.col("_upto") - F.col("rows")).alias("before"), "total")


def _bucketed(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    """Add ``_order_bucket``, which rises with ``order_col`` and holds about equally many rows each."""
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(order_col, probabilities, 0.25 / buckets) if probabilities else []
    # The bucketizer wants at least one inner bound; where none is needed any will do.
    splits = [-math.inf, *sorted({float(b) for b in bounds} or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol="_order_value", outputCol="_order_bucket",
                      handleInvalid="keep").transform(df.withColumn("_order_value", F.col(order_col).cast("double")))


def row_index(df: DataFrame, order_col: str, by: Sequence[str] = (),
              output: str = "position", buckets: int | None = None,
              tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Number rows 1..n within ``by`` in ascending ``order_col`` (numeric), gap-free.

    Bucket bounds are approximate quantiles of ``order_col``, so each (group,
    bucket) holds at most about one in ``buckets`` of all rows whatever the
    group sizes.  By default there are as many buckets as shuffle partitions.
    Equal order values always share a bucket.
    """
    order = [F.col(order_col), *[F.col(c) for c in tie_breakers]]
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = _bucketed(df, order_col, buckets)
    bucket = F.when(F.col(order_col).isNull(), -1).otherwise(F.col("_order_bucket")).cast("long")
    return _numbered(bucketed, by, order, bucket, output).drop("_order_value", "_order_bucket")
