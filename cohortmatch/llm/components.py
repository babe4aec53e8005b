"""Connected components of a table of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortmatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest reachable node) for every linked node that isn't a root.

    ``links`` has columns a and b.  Alternating star steps hang every node on
    the smallest node it can see until nothing changes, in a number of steps that
    grows with the logarithm of the longest path.  Minima are taken by
    aggregation, so a node with very many links is no group in one task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        # Larger neighbours of a node hang on its smallest neighbour.
        both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).where("high <> low").distinct()
        # Smaller neighbours of a node, and itself, hang on the smallest of them.
        lowest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(lowest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("m").alias("low"))
        edges = stored(small.where("high <> low").distinct(), "links")
