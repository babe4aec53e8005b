"""Distribution statistics per group, as tables.

Definitions follow the usual statistics-package conventions:

* quantiles interpolate linearly between order statistics (position
  ``1 + (n - 1) p``; Hyndman and Fan's type 7);
* skew and kurtosis are the moment ratios with small-sample factors
  (Joanes and Gill's type 3): ``g1 ((n-1)/n)^1.5`` and
  ``(g2 + 3)((n-1)/n)^2 - 3``; both are null for a constant group;
* the MAD is 1.4826 times the median absolute deviation from the median;
* the trimmed mean drops ``floor(t n)`` values from each end;
* box-plot whiskers (Tukey) are the most extreme observed values inside
  ``1.5 IQR`` of the quartiles.

Quantiles and trimmed means come from the counts of distinct values.  These are put
in order in buckets, whose totals tell where each order statistic lies, so no
task ever holds all values of a group, however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmatch.operators.ranking import value_counts

MAD_SCALE = 1.4826
QUARTILES = (0.25, 0.5, 0.75)
ALL = "_all_rows"


def _keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(ALL, F.lit(0)), [ALL]


def _unkeyed(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.drop(ALL) if keys == [ALL] else df


def _matched(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join per-group tables by their keys; a null key is a group like any other."""
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return left.join(right.withColumnsRenamed({k: f"_of_{k}" for k in keys}), same, how).drop(*[f"_of_{k}" for k in keys])


def _quantile(p: float) -> Column:
    """Over the distinct values of a group: interpolated between the two order statistics around ``p``."""
    place = (F.col("total") - 1) * F.lit(float(p))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("rows")), F.col("value")))

    low, high, part = at(F.floor(place)), at(F.ceil(place)), F.max(place - F.floor(place))
    return F.when(low == high, low).otherwise((1 - part) * low + part * high)


def quantiles(df: DataFrame, value: str, by: Sequence[str], named: dict[str, float], weight: str | None = None) -> DataFrame:
    """Exact quantiles of each group, one column per name; nulls are left out."""
    return value_counts(df, value, by, weight).groupBy(*by).agg(*[_quantile(p).alias(name) for name, p in named.items()])


BOX = dict(zip(("q1", "median", "q3"), QUARTILES))


def six_number_summary(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Min, first quartile, median, mean, third quartile, max and the null count.

    With no rows at all (and no grouping) the statistics are null and
    ``missing`` is 0.
    """
    v = F.col(value).cast("double")
    plain = df.groupBy(*by).agg(F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max"),
                                F.coalesce(F.sum(v.isNull().cast("long")), F.lit(0)).alias("missing"))
    return _matched(plain, quantiles(df, value, by, BOX), by, "left").select(*by, "min", "q1", "median", "mean", "q3", "max", "missing")


def long_format(df: DataFrame, columns: Sequence[str], by: Sequence[str],
                variable: str = "variable", value: str = "value") -> DataFrame:
    """Unpivot the named columns into (by..., variable, value) rows as doubles."""
    cast = df.select(*by, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(by), list(columns), variable, value)


def trimmed_mean(df: DataFrame, value: str, by: Sequence[str] = (), trim: float = 0.1) -> DataFrame:
    """Mean after dropping ``floor(trim * n)`` of the ``n`` non-null values at each end.

    Rows are first counted per distinct value, so a value that most of a group
    shares is one row, and only distinct values are put in order.
    """
    cut = F.floor(F.col("total") * F.lit(trim))
    # Rows of this value whose position lies between the two cuts.
    kept = F.greatest(F.least(F.col("before") + F.col("rows"), F.col("total") - cut) - F.greatest(F.col("before"), cut), F.lit(0))
    weighted = value_counts(df, value, by).withColumn("_kept", kept)
    mean = F.sum(F.when(F.col("_kept") > 0, F.col("value") * F.col("_kept"))) / F.nullif(F.sum("_kept"), F.lit(0))
    return _grouped(weighted, by, mean.alias("trimmed_mean"))


def _grouped(df: DataFrame, by: Sequence[str], *aggregates: Column) -> DataFrame:
    """One row per group that has rows; without ``by`` at most one row."""
    data, keys = _keyed(df, by)
    return _unkeyed(data.groupBy(*keys).agg(*aggregates), keys)


def median_abs_deviation(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Median and 1.4826 times the median absolute deviation from it, per group."""
    data, keys = _keyed(df.where(F.col(value).isNotNull()), by)
    medians = quantiles(data, value, keys, {"median": 0.5})
    deviations = _matched(data.select(*keys, F.col(value).cast("double").alias("_v")), medians, keys).select(
        *keys, "median", F.abs(F.col("_v") - F.col("median")).alias("_away"))
    return _unkeyed(quantiles(deviations, "_away", [*keys, "median"], {"mad": 0.5}).withColumn("mad", F.col("mad") * MAD_SCALE), keys)


def describe_by(df: DataFrame, columns: Sequence[str], by: Sequence[str],
                trim: float = 0.1) -> DataFrame:
    """Per group and variable: n, mean, sd, median, trimmed mean, MAD, min, max,
    range, skew, kurtosis and standard error (nulls skipped)."""
    long = long_format(df, columns, by).where(F.col("value").isNotNull())
    keys = [*by, "variable"]
    n = F.count("value")
    sd = F.stddev_samp("value")
    core = long.groupBy(*keys).agg(
        n.alias("n"),
        F.avg("value").alias("mean"),
        sd.alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("_g1"),
        F.kurtosis("value").alias("_g2"),
        F.stddev_pop("value").alias("_sd_pop"),
    )
    ratio = (F.col("n") - 1) / F.col("n")
    constant = F.col("_sd_pop") == 0
    described = core.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        "mean",
        "sd",
        "min",
        "max",
        (F.col("max") - F.col("min")).alias("range"),
        F.when(constant, F.lit(None)).otherwise(F.col("_g1") * F.pow(ratio, 1.5)).alias("skew"),
        F.when(constant, F.lit(None)).otherwise(
            (F.col("_g2") + 3) * F.pow(ratio, 2) - 3
        ).alias("kurtosis"),
        (F.col("sd") / F.sqrt(F.col("n"))).alias("se"),
    )
    trimmed = trimmed_mean(long, "value", keys, trim).withColumnRenamed("trimmed_mean", "trimmed")
    out = _matched(_matched(described, trimmed, keys), median_abs_deviation(long, "value", keys), keys)
    return out.select(
        *keys, "n", "mean", "sd", "median", "trimmed", "mad", "min", "max", "range",
        "skew", "kurtosis", "se",
    )


def box_fences(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, mean and Tukey fences (1.5 IQR beyond the quartiles) per group."""
    data, keys = _keyed(df.where(F.col(value).isNotNull()), by)
    means = data.groupBy(*keys).agg(F.avg(F.col(value).cast("double")).alias("mean"))
    stats = _matched(quantiles(data, value, keys, BOX), means, keys)
    iqr = F.col("q3") - F.col("q1")
    return _unkeyed(stats.withColumns({
        "low_fence": F.col("q1") - F.lit(1.5) * iqr,
        "high_fence": F.col("q3") + F.lit(1.5) * iqr,
    }), keys)


def boxplot_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, mean, whiskers at the most extreme values inside the fences, outlier count."""
    data, keys = _keyed(df.where(F.col(value).isNotNull()), by)
    fences = box_fences(data, value, keys)
    v = F.col(value).cast("double")
    inside = (v >= F.col("low_fence")) & (v <= F.col("high_fence"))
    whiskers = _matched(data, fences, keys).groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.sum((~inside).cast("long")).alias("outliers"),
    )
    out = _matched(fences, whiskers, keys).select(
        *keys, "q1", "median", "q3", "mean", "lower_whisker", "upper_whisker", "outliers"
    )
    return _unkeyed(out, keys)


def boxplot_outliers(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose value lies beyond their group's fences, with ``side`` 'low' or 'high'."""
    data, keys = _keyed(df, by)
    fences = box_fences(data, value, keys)
    v = F.col(value).cast("double")
    flagged = _matched(data, fences, keys).withColumn(
        "side",
        F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high")),
    ).where(F.col("side").isNotNull())
    return _unkeyed(flagged.drop("q1", "median", "q3", "mean", "low_fence", "high_fence"), keys)
