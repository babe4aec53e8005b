"""Exact greedy one-to-one nearest matching, distributed.

Contract.  Treated rows go in ascending id order; each takes the unused pool
row with the smallest ``(squared distance, pool feature vector, pool id)``.
This is Rubin's nearest-available matching, done exactly, with no caliper.

Parallel form.  Every pool row prefers earlier treated rows, so all pool rows
rank the treated the same way.  The stable matching is then unique and equals
the sequential greedy result, and deferred acceptance (Gale and Shapley)
finds it in parallel rounds of joins:

1. Cells: pool rows with identical features form one cell with a capacity.
2. Candidates: each distinct treated vector gets its nearest cells in exact
   order from :func:`nearest_cells` (a join by slabs, never a Cartesian product).
3. Rounds: every free treated row proposes to its best cell that is not
   already filled by earlier rows; each cell keeps its earliest proposers up
   to capacity and releases the rest.  A hold is tentative until no row is
   free.  The j-th of several identical treated rows starts at the j-th slot
   of their shared list, which the earlier ones must fill first anyway.
4. Refill: a row that runs out of listed cells gets a longer list; it is
   never dropped or approximated.
5. Assign: within a cell, the i-th earliest holder takes the i-th smallest id.

Each round's state is written to the session's checkpoint folder and read back,
which cuts lineage, lets a round survive lost executors and keeps size estimates
true, so planning takes as long in the last round as in the first.  Ranking inside cells
uses bucketed row numbers, so a hot cell (the zero-volume members) is not
sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmatch.functions.columns import squared_distance
from cohortmatch.operators.neighbors import nearest_cells
from cohortmatch.operators.ranking import ROWS_PER_BUCKET, latest_mark, rank_by_dense_order, row_index
from cohortmatch.session import stored

PAIR_COLUMNS = ("treated_id", "control_id", "match_order", "distance")
ALL = "_all_rows"


class PoolTooSmall(ValueError):
    """A group has more treated rows than pool rows to match them with."""


class InvalidMatchInput(ValueError):
    """Null features or repeated ids in the matcher's input."""


def _prepare(df: DataFrame, keys: list[str], id_col: str, features: Sequence[str],
             id_name: str) -> DataFrame:
    base = df if keys != [ALL] else df.withColumn(ALL, F.lit(0))
    return base.select(
        *keys, F.col(id_col).cast("long").alias(id_name),
        *[F.col(f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)],
    )


def _group_summary(df: DataFrame, keys: list[str], id_name: str, n_features: int) -> DataFrame:
    nulls = sum(
        (F.col(f"_f{i}").isNull() | F.isnan(F.col(f"_f{i}"))).cast("long")
        for i in range(n_features)
    )
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(id_name).alias("ids"),
        F.sum(nulls).alias("null_features"),
        F.sum(F.col(id_name).isNull().cast("long")).alias("null_ids"),
    )


def check_match_input(treated: DataFrame, pool: DataFrame, keys: list[str],
                      n_features: int) -> tuple[int, int]:
    """Raise unless ids are unique and present, features are set and pools suffice.

    Returns the total numbers of treated and pool rows.  The per-group
    summaries are reduced in the same pass to those totals and to the first
    offending group, so nothing but one row reaches the driver.
    """
    t = _group_summary(treated, keys, "tid", n_features).alias("t")
    p = _group_summary(pool, keys, "cid", n_features).alias("p")
    t_rows = F.coalesce(F.col("t.rows"), F.lit(0))
    p_rows = F.coalesce(F.col("p.rows"), F.lit(0))
    bad = (
        (t_rows > p_rows)
        | (F.col("t.rows") != F.col("t.ids")) | (F.col("p.rows") != F.col("p.ids"))
        | (F.col("t.null_features") > 0) | (F.col("p.null_features") > 0)
        | (F.col("t.null_ids") > 0) | (F.col("p.null_ids") > 0)
    )
    problem = F.struct(
        *[F.col(k) for k in keys], F.col("t.rows").alias("rows"), F.col("t.ids").alias("ids"),
        F.col("t.null_features").alias("null_features"), F.col("t.null_ids").alias("null_ids"),
        F.col("p.rows").alias("pool_rows"), F.col("p.ids").alias("pool_ids"),
        F.col("p.null_features").alias("pool_null_features"),
        F.col("p.null_ids").alias("pool_null_ids"),
    )
    summary = t.join(p, keys, "full").agg(
        F.sum(t_rows).alias("treated_rows"),
        F.sum(p_rows).alias("pool_rows"),
        F.min(F.when(bad, problem)).alias("problem"),
    ).first()
    row = summary["problem"]
    if row is not None:
        group = {k: row[k] for k in keys if k != ALL}
        if (row["null_features"] or 0) or (row["pool_null_features"] or 0):
            raise InvalidMatchInput(f"null or NaN matching features in group {group}")
        if (row["null_ids"] or 0) or (row["pool_null_ids"] or 0):
            raise InvalidMatchInput(f"null ids in group {group}")
        if (row["rows"] or 0) != (row["ids"] or 0) or (row["pool_rows"] or 0) != (row["pool_ids"] or 0):
            raise InvalidMatchInput(f"repeated ids in group {group}")
        raise PoolTooSmall(
            f"group {group}: {row['rows'] or 0} treated rows but only "
            f"{row['pool_rows'] or 0} pool rows"
        )
    return int(summary["treated_rows"] or 0), int(summary["pool_rows"] or 0)


def greedy_match(treated: DataFrame, pool: DataFrame, features: Sequence[str],
                 id_col: str = "member_id", by: Sequence[str] = (), lookahead: int = 16,
                 rows_per_bucket: int = ROWS_PER_BUCKET, with_rounds: bool = False):
    """Pair every treated row with its greedy nearest unused pool row.

    ``treated`` and ``pool`` hold ``by`` columns, ``id_col`` and the features.
    Each ``by`` group is matched on its own (several months at once, say).
    Returns ``by`` + ``treated_id``, ``control_id``, ``match_order`` (1-based
    position of the treated row in id order within its group) and
    ``distance`` (Euclidean; the absolute difference for one feature).
    With ``with_rounds`` the number of proposal rounds is returned as well.

    Raises :class:`PoolTooSmall` when a group has fewer pool than treated
    rows and :class:`InvalidMatchInput` for null features or repeated ids.
    """
    keys = list(by) if by else [ALL]
    n_feat = len(features)
    feats = [f"_f{i}" for i in range(n_feat)]
    t = _prepare(treated, keys, id_col, features, "tid")
    p = _prepare(pool, keys, id_col, features, "cid")
    n_treated, n_pool = check_match_input(t, p, keys, n_feat)

    # Positions of treated rows within their group: the order they choose in.
    t = stored(row_index(t, "tid", keys, output="ord", buckets=max(1, -(-n_treated // rows_per_bucket))), "match-treated")
    cells = stored(
        p.groupBy(*keys, *feats).agg(F.count(F.lit(1)).alias("cap"))
        .withColumn("cell_id", F.monotonically_increasing_id()), "match-cells"
    )
    vectors = stored(
        t.groupBy(*keys, *feats).agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("qid", F.monotonically_increasing_id())
        .withColumn("need", F.col("cnt") * 2 + F.lit(lookahead)), "match-vectors"
    )

    def candidates_for(qvecs: DataFrame) -> DataFrame:
        return nearest_cells(qvecs, cells, feats, by=keys, query_id="qid", cell_id="cell_id",
                             need_col="need", weight_col="cap")

    def with_lists(rows: DataFrame) -> DataFrame:
        # Each row carries the length of its vector's list and whether the list
        # holds the whole pool, so rounds and status checks need no extra join.
        lists = cand.groupBy(*keys, "qid").agg(
            F.max("rank").alias("_len"), F.max(F.col("complete").cast("int")).alias("_complete")
        )
        return rows.join(lists, [*keys, "qid"], "left").select(
            *keys, "tid", "ord", "qid", "ptr", "cell_id", "cap",
            F.coalesce(F.col("_len"), F.lit(0)).cast("long").alias("list_len"),
            F.coalesce(F.col("_complete"), F.lit(0)).alias("complete"),
        )

    cand = candidates_for(vectors)
    # The j-th identical treated row starts at the cell holding slot j of the list.
    numbered = rank_by_dense_order(t.join(vectors.select(*keys, *feats, "qid"), [*keys, *feats], "inner"),
                                   [*keys, "qid"], "ord", output="slot", width=rows_per_bucket)
    starts = cand.select(*keys, "qid", (F.col("weight_before") + 1).alias("slot"), F.col("rank").cast("long").alias("ptr"))
    first = latest_mark(numbered.select(*keys, "qid", "slot", "tid", "ord"), starts, [*keys, "qid"], "slot", "ptr", rows_per_bucket)
    none = F.lit(None).cast("long")
    state = stored(with_lists(first.withColumns({"ptr": F.coalesce("ptr", F.lit(1)), "cell_id": none, "cap": none})), "match-state")

    rounds = 0
    free = F.col("cell_id").isNull()
    past_end = free & (F.col("ptr") > F.col("list_len"))
    while True:
        status = state.agg(
            F.sum(free.cast("long")).alias("free"),
            F.sum((past_end & (F.col("complete") == 0)).cast("long")).alias("short"),
            F.sum((past_end & (F.col("complete") == 1)).cast("long")).alias("stuck"),
        ).first()
        if not status["free"]:
            break
        if status["stuck"]:
            raise PoolTooSmall("a treated row ran out of pool rows to propose to")
        if status["short"]:
            short = state.where(past_end).select(*keys, "qid").distinct()
            vectors = stored(
                vectors.join(short.withColumn("_grow", F.lit(True)), [*keys, "qid"], "left")
                .withColumn("need", F.when(F.col("_grow"), F.col("need") * 4).otherwise(F.col("need")))
                .drop("_grow"), "match-vectors"
            )
            longer = candidates_for(vectors.join(short, [*keys, "qid"], "left_semi"))
            cand = stored(cand.join(short, [*keys, "qid"], "left_anti").unionByName(longer), "match-candidates")
            state = stored(with_lists(state.drop("list_len", "complete")), "match-state")
            continue
        rounds += 1
        state = stored(_proposal_round(state, cand, keys, lookahead, rows_per_bucket), "match-state")

    pairs = _assign(state, t, p, cells, keys, feats, rows_per_bucket, n_pool)
    out_keys = [] if keys == [ALL] else keys
    result = pairs.select(*out_keys, *PAIR_COLUMNS)
    return (result, rounds) if with_rounds else result


def _proposal_round(state: DataFrame, cand: DataFrame, keys: list[str], lookahead: int, width: int) -> DataFrame:
    """Every free row proposes to the next cell that may take it; every cell keeps its earliest rows.

    A row's ``cell_id`` is the cell that holds it, at ``ptr`` in its list, or null.
    """
    row = [*keys, "tid", "ord", "qid", "list_len", "complete"]
    held = state.where(F.col("cell_id").isNotNull())
    # A cell that is full of earlier rows stays so, and later rows pass it by.
    full = held.groupBy(*keys, "cell_id").agg(
        F.count(F.lit(1)).alias("_held"), F.max("ord").alias("_last"), F.max("cap").alias("_cap")
    ).where("_held >= _cap").select(*keys, "cell_id", "_last")
    window = state.where(F.col("cell_id").isNull()).withColumn(
        "rank", F.explode(F.sequence(F.col("ptr"), F.col("ptr") + F.lit(lookahead - 1)))
    )
    options = window.drop("cell_id", "cap").join(
        cand.select(*keys, "qid", F.col("rank").cast("long").alias("rank"), "cell_id", F.col("weight").alias("cap")), [*keys, "qid", "rank"], "left"
    ).join(full, [*keys, "cell_id"], "left")
    open_cell = F.col("cell_id").isNotNull() & (F.col("_last").isNull() | (F.col("_last") > F.col("ord")))
    proposals = options.groupBy(*row, "ptr").agg(
        F.min(F.when(open_cell, F.struct("rank", "cell_id", "cap"))).alias("_best")
    ).select(
        # A row with no open cell in its window moves past it, but never beyond the
        # end of its list: ranks after the end are only examined once refilled.
        *row, F.coalesce("_best.rank", F.least(F.col("ptr") + F.lit(lookahead), F.col("list_len") + 1)).alias("ptr"),
        "_best.cell_id", "_best.cap",
    )
    # Rows without a cell are ranked among themselves, to no effect.
    ranked = rank_by_dense_order(held.select(*row, "ptr", "cell_id", "cap").unionByName(proposals),
                                 [*keys, "cell_id"], "ord", output="_pos", width=width)
    released = F.col("_pos") > F.col("cap")
    return ranked.select(
        *row, F.when(released, F.col("ptr") + 1).otherwise(F.col("ptr")).alias("ptr"),
        F.when(~released, F.col("cell_id")).alias("cell_id"), F.when(~released, F.col("cap")).alias("cap"),
    )


def _assign(state: DataFrame, treated: DataFrame, pool: DataFrame, cells: DataFrame,
            keys: list[str], feats: list[str], width: int, n_pool: int) -> DataFrame:
    holders = rank_by_dense_order(
        state.select(*keys, "tid", "ord", "cell_id"),
        [*keys, "cell_id"], "ord", output="slot", width=width,
    )
    members = pool.join(cells.select(*keys, *feats, "cell_id"), [*keys, *feats], "inner")
    members = row_index(members, "cid", [*keys, "cell_id"], output="slot",
                        buckets=max(1, -(-n_pool // width)))
    pairs = holders.join(
        members.select(*keys, "cell_id", "slot", "cid", *[F.col(f).alias(f"_c{f}") for f in feats]),
        [*keys, "cell_id", "slot"], "inner",
    ).join(treated.select(*keys, "tid", *feats), [*keys, "tid"], "inner")
    if len(feats) == 1:
        distance = F.abs(F.col(feats[0]) - F.col(f"_c{feats[0]}"))
    else:
        distance = F.sqrt(squared_distance(feats, [f"_c{f}" for f in feats]))
    return pairs.select(
        *keys,
        F.col("tid").alias("treated_id"),
        F.col("cid").alias("control_id"),
        F.col("ord").cast("int").alias("match_order"),
        distance.alias("distance"),
    )


def nearest_controls(treated: DataFrame, pool: DataFrame, features: Sequence[str], k: int = 1,
                     id_col: str = "member_id", by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` nearest pool rows of every treated row, with reuse allowed.

    Ties go to the smaller pool feature vector, then the smaller id.  Returns
    ``by`` + ``treated_id``, ``rank`` (1..min(k, pool size)), ``control_id``
    and ``distance``.
    """
    keys = list(by) if by else [ALL]
    feats = [f"_f{i}" for i in range(len(features))]
    t = _prepare(treated, keys, id_col, features, "tid")
    p = _prepare(pool, keys, id_col, features, "cid")
    cells = stored(
        p.groupBy(*keys, *feats).agg(F.count(F.lit(1)).alias("cap"))
        .withColumn("cell_id", F.monotonically_increasing_id()), "match-cells"
    )
    vectors = stored(
        t.groupBy(*keys, *feats).agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("qid", F.monotonically_increasing_id())
        .withColumn("need", F.lit(k).cast("long")), "match-vectors"
    )
    cand = nearest_cells(vectors, cells, feats, by=keys, query_id="qid", cell_id="cell_id",
                         need_col="need", weight_col="cap")
    # Only the first k members of a cell (by id) can ever be among k nearest.
    members = row_index(
        p.join(cells.select(*keys, *feats, "cell_id"), [*keys, *feats], "inner"),
        "cid", [*keys, "cell_id"], output="slot",
    ).where(F.col("slot") <= k)
    ranked = (
        cand.join(members.select(*keys, "cell_id", "slot", "cid"), [*keys, "cell_id"], "inner")
        .withColumn("rank", F.col("weight_before") + F.col("slot"))
        .where(F.col("rank") <= k)
    )
    out = t.join(vectors.select(*keys, *feats, "qid"), [*keys, *feats], "inner").join(
        ranked.select(*keys, "qid", "rank", "cid", "d2"), [*keys, "qid"], "inner"
    )
    distance = F.sqrt(F.col("d2"))
    out_keys = [] if keys == [ALL] else keys
    return out.select(
        *out_keys,
        F.col("tid").alias("treated_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("cid").alias("control_id"),
        distance.alias("distance"),
    )


def match_workload(members: DataFrame, features: Sequence[str], arm_col: str = "arm",
                   treated: str = "treated", pool: str = "pool",
                   by: Sequence[str] = ("period",)) -> DataFrame:
    """Per group: what the matcher will face.

    Returns ``by``, ``treated`` and ``pool`` row counts, ``treated_vectors``
    and ``pool_cells`` (distinct feature vectors of each arm: the matcher
    works on these, not on members) and ``largest_cell`` with its share of
    the pool, which shows how hot the most common pool vector is.
    """
    keys = list(by)
    feats = [F.col(f).cast("double") for f in features]
    vectors = members.where(F.col(arm_col).isin(treated, pool)).groupBy(
        *keys, arm_col, *feats
    ).agg(F.count(F.lit(1)).alias("_rows"))
    is_t = F.col(arm_col) == treated
    is_p = F.col(arm_col) == pool
    out = vectors.groupBy(*keys).agg(
        F.sum(F.when(is_t, F.col("_rows")).otherwise(0)).alias("treated"),
        F.sum(F.when(is_p, F.col("_rows")).otherwise(0)).alias("pool"),
        F.sum(is_t.cast("long")).alias("treated_vectors"),
        F.sum(is_p.cast("long")).alias("pool_cells"),
        F.max(F.when(is_p, F.col("_rows"))).alias("largest_cell"),
    )
    return out.withColumn("largest_cell_share", F.try_divide(F.col("largest_cell"), F.col("pool")))
