"""Exact nearest-neighbour lists by table-to-table joins.

A query vector must be compared with the candidate vectors near it, never with
all of them (that would be a Cartesian product).  Each feature's axis is cut into
slabs that hold about equally many candidates, so a few extreme values can't
crowd all others into one slab.  The search has two steps:

1. A query looks at the slabs around its own and takes the distance within which
   it found enough.  Only queries that found too little look further afield.
2. Every candidate within that distance lies in the slabs that it reaches into,
   so the candidates found there are exactly the nearest ones, in exact order.

Nothing is approximate: an LSH join would change the answer, so it is not used.
Candidates are ordered by squared distance (summed in feature order, as
doubles), then by their feature values.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmatch.functions.columns import squared_distance
from cohortmatch.session import stored

#: Candidates that the slabs of all features together leave in one place, were they spread evenly.
CELLS_PER_PLACE = 32
#: Bounds of one feature that are sent along with a task; with more candidates slabs fill up.
MOST_SLABS = 1 << 16
# Keeps float rounding from leaving out a slab that the radius just touches.
MARGIN = 1.0 + 1e-9
ALL = "_all_rows"


def slab_bounds(cells: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> list[list[float]]:
    """Per feature the bounds between slabs of equally many cells.

    Features with few distinct values get a slab for each, and the others share
    what is left, so that a group's cells are divided by their number.
    """
    groups = F.approx_count_distinct(F.struct(*by)) if by else F.lit(1)
    row = cells.agg(F.count(F.lit(1)).alias("cells"), groups.alias("groups"), *[F.approx_count_distinct(f).alias(f"d{i}") for i, f in enumerate(features)]).first()
    places = max(1.0, row["cells"] / max(1, row["groups"]) / CELLS_PER_PLACE)
    bounds: list[list[float]] = [[] for _ in features]
    fewest_first = sorted(range(len(features)), key=lambda i: row[f"d{i}"])
    for left, i in zip(range(len(features), 0, -1), fewest_first):
        slabs = min(max(1, row[f"d{i}"]), math.ceil(places ** (1 / left)), MOST_SLABS)
        places = max(1.0, places / slabs)
        if slabs > 1:
            cuts = cells.approxQuantile(features[i], [k / slabs for k in range(1, slabs)], 0.25 / slabs)
            bounds[i] = sorted({float(c) for c in cuts})
    return bounds


def _in_slabs(df: DataFrame, values: Sequence[Column], bounds: list[list[float]], prefix: str) -> DataFrame:
    """Add the slab number of each value as ``prefix`` + i."""
    names = [f"{prefix}{i}" for i in range(len(values))]
    raw = df.withColumns({f"_raw{n}": v for n, v in zip(names, values)})
    # The bucketizer wants an inner bound; where there is one slab only, everything lies below it.
    splits = [[-math.inf, *(b or [sys.float_info.max]), math.inf] for b in bounds]
    placed = Bucketizer(splitsArray=splits, inputCols=[f"_raw{n}" for n in names], outputCols=names, handleInvalid="keep").transform(raw)
    return placed.withColumns({n: F.col(n).cast("int") for n in names}).drop(*[f"_raw{n}" for n in names])


def _probes(queries: DataFrame, low: Sequence[Column], high: Sequence[Column], bounds: list[list[float]]) -> DataFrame:
    """One row per query and place to look at, as ``_b`` + i."""
    for i, (a, b) in enumerate(zip(low, high)):
        queries = queries.withColumn(f"_b{i}", F.explode(F.sequence(F.greatest(a, F.lit(0)), F.least(b, F.lit(len(bounds[i]))))))
    return queries


def candidate_pairs(queries: DataFrame, cells: DataFrame, bounds: list[list[float]], keys: Sequence[str]) -> DataFrame:
    """Every query with each cell within its ``_radius2``, a squared distance, as ``_d2``.

    ``queries`` has _q0, _q1, ... and ``cells`` _c0, _c1, ... and their slabs _b0, _b1, ...
    """
    n = len(bounds)
    reach = F.sqrt("_radius2") * MARGIN
    edges = _in_slabs(_in_slabs(queries, [F.col(f"_q{i}") - reach for i in range(n)], bounds, "_low"),
                      [F.col(f"_q{i}") + reach for i in range(n)], bounds, "_high")
    probes = _probes(edges, [F.col(f"_low{i}") for i in range(n)], [F.col(f"_high{i}") for i in range(n)], bounds)
    pairs = probes.drop(*[f"_{e}{i}" for e in ("low", "high") for i in range(n)]).join(cells, [*keys, *[f"_b{i}" for i in range(n)]], "inner")
    return pairs.withColumn("_d2", squared_distance([f"_q{i}" for i in range(n)], [f"_c{i}" for i in range(n)]))


def search_radius(queries: DataFrame, cells: DataFrame, bounds: list[list[float]], keys: Sequence[str]) -> DataFrame:
    """The queries with ``_radius2``, within which each finds the weight that it needs (``_need``).

    It is infinite for queries that need more than their group holds.
    """
    n = len(bounds)
    pending = _in_slabs(queries, [F.col(f"_q{i}") for i in range(n)], bounds, "_at")
    order = Window.partitionBy(*keys, "_query").orderBy("_d2").rowsBetween(Window.unboundedPreceding, 0)
    found, reach = None, 1
    while True:
        last = reach >= max(map(len, bounds))
        probes = _probes(pending, [F.col(f"_at{i}") - reach for i in range(n)], [F.col(f"_at{i}") + reach for i in range(n)], bounds)
        pairs = probes.join(cells, [*keys, *[f"_b{i}" for i in range(n)]], "inner").withColumn(
            "_d2", squared_distance([f"_q{i}" for i in range(n)], [f"_c{i}" for i in range(n)]))
        enough = pairs.withColumn("_sum", F.sum("_weight").over(order)).where("_sum >= _need")
        level = enough.groupBy(*keys, "_query").agg(F.min("_d2").alias("_radius2"))
        level = stored(pending.join(level, [*keys, "_query"], "left"), "search-radius")
        served = level if last else level.where("_radius2 is not null")
        found = served if found is None else found.unionByName(served)
        pending = level.where("_radius2 is null").drop("_radius2")
        if last or pending.isEmpty():
            return found.withColumn("_radius2", F.coalesce("_radius2", F.lit(math.inf))).drop(*[f"_at{i}" for i in range(n)])
        reach *= 4


def nearest_cells(queries: DataFrame, cells: DataFrame, features: Sequence[str],
                  by: Sequence[str] = (), query_id: str = "qid", cell_id: str = "cell_id",
                  need_col: str = "need", weight_col: str | None = None) -> DataFrame:
    """For each query, its nearest cells in exact order, enough to cover its need.

    ``queries`` has ``by``, ``query_id``, the features and ``need_col``;
    ``cells`` has ``by``, ``cell_id``, the features and optionally
    ``weight_col`` (a capacity; 1 per cell without it).  Feature vectors of
    cells must be distinct within a group.  A query's list is the shortest
    prefix of its preference order whose weights reach its need, or every cell
    of its group when all of them weigh less.

    Returns ``by``, ``query_id``, ``rank`` (1-based), ``cell_id``, ``weight``,
    ``weight_before`` (sum of earlier weights), ``d2`` (squared distance) and
    ``complete`` (true when the list holds every cell of the group).
    """
    keys = list(by) if by else [ALL]
    q_feats = [f"_q{i}" for i in range(len(features))]
    c_feats = [f"_c{i}" for i in range(len(features))]
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    cells_n = (cells if by else cells.withColumn(ALL, F.lit(0))).select(
        *keys, F.col(cell_id).alias("_cell"),
        *[F.col(f).cast("double").alias(c) for f, c in zip(features, c_feats)],
        weight.alias("_weight"),
    )
    queries_n = (queries if by else queries.withColumn(ALL, F.lit(0))).select(
        *keys, F.col(query_id).alias("_query"),
        *[F.col(f).cast("double").alias(q) for f, q in zip(features, q_feats)],
        F.col(need_col).cast("long").alias("_need"),
    )
    bounds = slab_bounds(cells_n, c_feats, keys)
    placed = _in_slabs(cells_n, [F.col(c) for c in c_feats], bounds, "_b")
    pairs = candidate_pairs(search_radius(queries_n, placed, bounds, keys), placed, bounds, keys).where("_d2 <= _radius2")

    order = Window.partitionBy(*keys, "_query").orderBy("_d2", *c_feats)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn(
        "weight_before", F.coalesce(F.sum("_weight").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).where("weight_before < _need")
    # One row per matching group (a month).
    sizes = cells_n.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cells"))
    listed = ranked.withColumn("_listed", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_query"))).join(sizes, keys, "inner")
    result = stored(listed.select(
        *keys, F.col("_query").alias(query_id), "rank", F.col("_cell").alias(cell_id), F.col("_weight").alias("weight"),
        "weight_before", F.col("_d2").alias("d2"), (F.col("_listed") == F.col("_cells")).alias("complete"),
    ), "nearest-cells")
    return result if by else result.drop(ALL)
