"""A Merkle manifest of a dataset: proves that single rows are still what they were.

Every row is a leaf, the hash of its columns.  The leaves of a source stand in the
order of their keys; every run of ``FANOUT`` nodes is hashed to their parent until
one node remains, the source's subroot.  The subroots are hashed to the root in the
same way.  All inner nodes are kept as rows that name their parent.

To check rows, a recursive query climbs from their leaves to the root.  At each
node it takes the digests of the siblings and folds the row's own into the
parent's.  Only an unchanged row arrives at the root that was published.  Leaves of
one run pass through the same nodes, so they climb as one row of the query.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortmatch.llm.storage import stored
from cohortmatch.operators.ranking import row_index

FANOUT = 16
DIGEST = 64  # characters of a digest
TOP = -1  # the tree of all sources
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

CLIMB = f"""
WITH RECURSIVE climb (run, up, place, folded, above) AS (
  SELECT run, up, place, folded, '' FROM {{starts}}
  UNION ALL
  SELECT climb.run, nodes.up, nodes.place,
         transform(climb.folded, digest -> sha2(overlay(nodes.digests PLACING digest FROM climb.place * {DIGEST} + 1 FOR {DIGEST}), 256)),
         concat(climb.above, overlay(nodes.digests PLACING '' FROM climb.place * {DIGEST} + 1 FOR {DIGEST}))
  FROM climb INNER JOIN {{nodes}} AS nodes ON climb.up = nodes.node
)
SELECT run, folded, above FROM climb WHERE up IS NULL
"""


@dataclass
class Manifest:
    """``leaves``: source, key, nth, digest, tree, at, width; ``nodes``: node, up, place, digests; ``subroots``: tree, subroot."""

    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def row_digest(columns: Sequence[str]) -> Column:
    """The hash of a row: every value with its length in bytes before it, and ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _leaves(docs: DataFrame, columns: Sequence[str], source: str, key: str) -> DataFrame:
    return docs.select(F.col(source).cast("string").alias("source"), F.col(key).cast("long").alias("key"), row_digest(columns).alias("digest"))


def _nth() -> Column:
    """Tells rows apart that repeat a source and key."""
    return F.row_number().over(Window.partitionBy("source", "key").orderBy("digest"))


def _run(at: Column) -> Column:
    return F.floor(at / FANOUT).cast("long")


def _node(tree: Column, level: int, at: Column) -> Column:
    return F.concat_ws("/", tree.cast("string"), F.lit(str(level)), at.cast("string"))


def _link(level: int, trees: int) -> tuple[Column, Column]:
    """The parent of a node and its place there.  Where there are several ``trees``, their last nodes hang in one above."""
    at, tree, last = F.col("at"), F.col("tree"), F.col("width") == 1
    above = _node(F.lit(TOP), 1, _run(tree)) if trees > 1 else F.lit(None).cast("string")
    return (F.when(last, above).otherwise(_node(tree, level + 1, _run(at))).alias("up"),
            F.when(last, tree % FANOUT).otherwise(at % FANOUT).cast("int").alias("place"))


def _grow(rows: DataFrame, trees: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of nodes (tree, at, width, digest) until each tree has one left.

    Returns the inner nodes of each level and every tree's last node.
    """
    level, nodes, last = 0, [], rows.where("width = 1").select("tree", "digest")
    widest = rows.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        level, widest = level + 1, -(-widest // FANOUT)
        runs = rows.where("width > 1").groupBy("tree", _run(F.col("at")).alias("at")).agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda n: n["digest"]), "").alias("digests"),
            F.ceil(F.first("width") / FANOUT).cast("long").alias("width"))
        rows = stored(runs.withColumn("digest", F.sha2("digests", 256)), "manifest-level")
        nodes.append(rows.select(_node(F.col("tree"), level, F.col("at")).alias("node"), *_link(level, trees), "digests"))
        last = last.union(rows.where("width = 1").select("tree", "digest"))
    return nodes, last


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, source: str = "source", key: str = "doc_id") -> Manifest:
    """Hash every row of ``docs`` and all levels above.

    Sources stand in the order of their UTF-8 bytes, null first; a null source is a
    source of its own.  Keys are integers, null first; rows that repeat a key stand in
    the order of their digests.  Without rows there is no root.  Columns that aren't
    named in ``columns`` take no part.
    """
    rows = stored(_leaves(docs, columns, source, key), "manifest-leaves")
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("width")).orderBy(F.asc_nulls_first("source"))
    ordered = stored(counts.withColumn("order", F.monotonically_increasing_id()), "manifest-sources")
    sources = stored(row_index(ordered, "order", output="tree").select(F.col("source").alias("_source"), (F.col("tree") - 1).alias("tree"), "width"), "manifest-sources")
    trees = sources.count()
    placed = row_index(rows, "key", ["source"], output="at", tie_breakers=["digest"])
    leaves = stored(placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                    .withColumns({"at": F.col("at") - 1, "nth": _nth()}), "manifest-leaves")
    inner, subroots = _grow(leaves.select("tree", "at", "width", "digest"), trees)
    subroots = stored(subroots, "manifest-subroots")
    above, top = _grow(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("width"), "digest"), 0)
    nodes = docs.sparkSession.createDataFrame([], "node string, up string, place int, digests string")
    for level in [*inner, *above]:
        nodes = nodes.union(level)
    root = top.first()
    return Manifest(leaves, stored(nodes, "manifest-nodes"), subroots.withColumnRenamed("digest", "subroot"), root["digest"] if root else None)


def verify_rows(manifest: Manifest, docs: DataFrame, columns: Sequence[str] = COLUMNS, source: str = "source", key: str = "doc_id") -> DataFrame:
    """Check ``docs`` as they are now against a manifest of how they were.

    Returns one row per leaf: key, leaf, subroot, root and proof_sha256 (the hash of
    all siblings on its way up), all as published, then folded_root, which follows
    from the row as it is now, and verified.  Rows are found by source and key, those
    that repeat both in the order of their digests.  A row that is gone has a null
    folded_root and isn't verified; rows that the manifest doesn't know are left out.
    """
    spark = docs.sparkSession
    now = _leaves(docs, columns, source, key).withColumn("nth", _nth()).select(
        *[F.col(c).alias(f"_{c}") for c in ("source", "key", "nth")], F.col("digest").alias("now"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("source", "key", "nth")]
    up, place = _link(1, manifest.subroots.count())
    lone = F.col("width") == 1
    # What the leaves of one run have in common: from here on they are one row.
    members = manifest.leaves.join(now, same, "left").groupBy("tree", _run(F.col("at")).alias("at")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("at").alias("place"), "key", "digest", "now"))).alias("leaves"), F.first("width").alias("leaf_width"))
    runs = members.withColumn("width", F.ceil(F.col("leaf_width") / FANOUT).cast("long")).withColumn(
        "digests", F.array_join(F.transform("leaves", lambda n: n["digest"]), ""))

    def others(n: Column, put: Column) -> Column:
        return F.overlay("digests", put, (n["place"] % FANOUT * DIGEST + 1).cast("int"), F.lit(DIGEST))

    alone = F.col("leaf_width") == 1
    runs = stored(runs.select(
        F.concat_ws("/", "tree", "at").alias("run"), "tree", up, place,
        F.transform("leaves", lambda n: F.struct(n["key"].alias("key"), n["digest"].alias("leaf"), others(n, F.lit("")).alias("siblings"))).alias("leaves"),
        F.transform("leaves", lambda n: F.when(alone, n["now"]).otherwise(F.sha2(others(n, n["now"]), 256))).alias("folded")), "manifest-runs")

    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        climbed = stored(spark.sql(CLIMB, starts=runs.select("run", "up", "place", "folded"), nodes=manifest.nodes), "manifest-climb")
    finally:
        spark.conf.set(limit, before)
    each = (runs.drop("folded").join(climbed, "run").join(manifest.subroots, "tree")
            .select("subroot", "above", F.inline(F.arrays_zip("leaves", "folded"))))
    root = F.lit(manifest.root)
    return each.select(F.col("leaves.key").alias(key), "leaves.leaf", "subroot", root.alias("root"),
                       F.sha2(F.concat("leaves.siblings", "above"), 256).alias("proof_sha256"), F.col("folded").alias("folded_root"),
                       F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"))
