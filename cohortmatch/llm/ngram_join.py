"""Exact Jaccard self-join of documents on word n-grams, by token combinations.

Two sets that are similar enough differ in at most D tokens, where D follows
from their sizes.  All tokens are dealt by hash into a few more than D classes,
so two linked sets agree completely in at least one class.  The tokens of a set
in one class are therefore indexed together, as one combination of as many
tokens as fall there (a single token in thinly filled classes).  Combinations
of several tokens are rare even where single tokens are frequent, as with
passages that many documents share.

Documents that share a combination are candidates.  Each is first verified
against the smallest document of its bucket, which settles groups of copies with
one comparison per member.  A bucket that still holds several components gets as
its hub the text that its members are variants of.  What remains are links
between members of which at least one is not linked to the hub.  Two such members
always differ from it in some of the same tokens, so variants of one text are
compared only where they share rare differences.  Members that have little in
common with the hub are indexed again with more classes, where each set's most
frequent combinations can be left out.  No link between different texts
is lost: either it is verified itself or its ends are already connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cohortmatch.llm.components import connected_components
from cohortmatch.llm.storage import stored
from cohortmatch.llm.words import TextBlock, mix, text_blocks
from cohortmatch.llm.workers import lean

FILTER_BITS = 1 << 23
MEMBERS_PER_TASK_GROUP = 500
REMEMBERED = 200_000  # sets that a task knows again
NEAR = 3
COMPARED = (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int32())


@dataclass(frozen=True)
class Similarity:
    """Link where intersection / union is at least ``num / den``; sets of ``words``-word shingles."""

    num: int = 85
    den: int = 100
    words: int = 4

    def apart(self, differing: str, sizes: str, times: float = 1) -> str:
        """SQL: sets of these sizes in total differ in more than ``times`` what linked sets may differ in."""
        return f"{differing} * {self.den + self.num} > {times} * {self.den - self.num} * ({sizes})"

    def within(self, differing: int, sizes: int, times: int = 1) -> bool:
        return differing * (self.den + self.num) <= times * (self.den - self.num) * sizes


class Bands:
    """Size bands such that linked sets lie in one band or in neighbouring ones."""

    def __init__(self, similarity: Similarity, extension: float = 0.0):
        self.num, self.den, self.extension = similarity.num, similarity.den, extension
        self.starts = [1, 2]
        self.plans: dict[int, tuple[int, int]] = {}

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            self.starts.append(max(self.starts[-1] + 1, self.starts[-1] * self.den // self.num + 1))
        return int(np.searchsorted(self.starts, size, side="right")) - 1

    def plan(self, band: int) -> tuple[int, int]:
        """Classes for sets of this band and the next one up, and D, the most tokens they may differ in."""
        if band not in self.plans:
            while len(self.starts) <= band + 1:
                self.of(self.starts[-1])
            largest = self.starts[band + 1] - 1
            most = (largest + largest * self.den // self.num) * (self.den - self.num) // (self.den + self.num)
            # Spare classes, so that agreement in empty classes alone is as good as impossible.
            spare = math.ceil(self.extension * most)
            while _poisson_tail((most + 1 + spare) * math.exp(-self.starts[band] / (most + 1 + spare)), spare + 1) > 1e-6 and spare < (1 + self.extension) * most:
                spare += 1
            self.plans[band] = (most + 1 + spare, most)
        return self.plans[band]

    def agreeing(self, tokens: np.ndarray) -> tuple[int, int]:
        """In how many filled classes any linked set agrees at least, in the even and in the odd one of the set's two bands."""
        least, own = [0, 0], self.of(len(tokens))
        for band in (own, own - 1) if own else (own,):
            classes, most = self.plan(band)
            at = ((tokens >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
            least[band % 2] = int(np.count_nonzero(at[1:] != at[:-1])) + 1 - most
        return least[0], least[1]

    def signatures(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One hash per class of tokens, for the set's own band and the one below.

        With each come its band and the set's slack there: D + 1 less the filled
        classes, so that slack plus the signatures shared with other sets is how
        many of the shared ones, rarest first, must be looked at.  The last bit
        of a hash tells even bands from odd ones.
        """
        none = np.zeros(0, dtype=np.uint64)
        if not len(tokens):
            return none, none.astype(np.int32), none.astype(np.int32)
        own, out, bands, slack = self.of(len(tokens)), [none], [], []
        for band in (own, own - 1) if own else (own,):
            classes, most = self.plan(band)
            if not most:
                continue  # only equal sets are linked, and those are grouped by their hash
            at = ((tokens >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            filled = at[first]
            scheme = np.uint64((band + 1) << 32)
            out.append(mix(np.add.reduceat(mix(tokens), first) ^ mix(filled + scheme)))
            bands += [band] * len(filled)
            slack += [most + 1 - len(filled)] * len(filled)
            if classes - len(filled) >= classes - most:
                # Few tokens in few classes: agreement may lie in empty classes only.
                empty = np.setdiff1d(np.arange(classes, dtype=np.uint64), filled)
                out.append(mix(mix(empty + scheme)))
                bands += [-1 - band] * len(empty)
                slack += [classes] * len(empty)
        places = np.array(bands, dtype=np.int32)
        odd = (np.where(places < 0, -1 - places, places) % 2).astype(np.uint64)
        return np.concatenate(out) & ~np.uint64(1) | odd, places, np.array(slack, dtype=np.int32)


def _poisson_tail(mean: float, least: int) -> float:
    term = total = math.exp(-mean)
    for k in range(1, least):
        term *= mean / k
        total += term
    return 1 - total


def shingle_sets(block: TextBlock, words: int) -> Iterator[np.ndarray]:
    """Per document the sorted hashes of its distinct shingles; a shorter text is one shingle."""
    hashes = block.word_hashes()
    count = len(hashes) - words + 1
    joined = np.zeros(max(count, 0), dtype=np.uint64)
    for k in range(words):
        if count > 0:
            joined = mix(joined ^ hashes[k:k + count])
    for first, last in zip(block.first_word[:-1], block.first_word[1:]):
        if last - first >= words:
            yield np.unique(joined[first:last - words + 1])
        elif last > first:
            whole = np.array([last - first], dtype=np.uint64)
            for h in hashes[first:last]:
                whole = mix(whole ^ h)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)


def describe_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row of key and text: the set's size, a 128-bit hash of it, and how many combinations linked sets share (see ``Bands.agreeing``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(similarity)
        for batch in batches:
            sizes, high, low, least = [], [], [], []
            for block in text_blocks(batch.column(1)):
                for tokens in shingle_sets(block, similarity.words):
                    sizes.append(len(tokens))
                    high.append(np.add.reduce(mix(tokens)))
                    low.append(np.add.reduce(mix(tokens ^ np.uint64(0x5851F42D4C957F2D))))
                    least.append(bands.agreeing(tokens) if len(tokens) else (0, 0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(high, dtype=np.uint64).view(np.int64)),
                                              pa.array(np.array(low, dtype=np.uint64).view(np.int64)), *(pa.array([n[k] for n in least], pa.int32()) for k in range(2))],
                                             ["id", "size", "high", "low", "even", "odd"])

    return texts.mapInArrow(lean(run), "id long, size long, high long, low long, even int, odd int")


def index_combinations(texts: DataFrame, similarity: Similarity, extension: float = 0.0) -> DataFrame:
    """A row per signature and document.  A task indexes equal sets that it meets again only once.

    ``extension`` adds classes, as a multiple of D; linked sets then agree in
    that many more of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(similarity, extension), set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column(1)):
                found, owners, sizes, places, slacks = [], [], [], [], []
                for row, tokens in enumerate(shingle_sets(block, similarity.words), block.rows.start):
                    whole = (len(tokens), int(np.add.reduce(mix(tokens))))
                    if whole in seen:
                        continue
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(whole)
                    own, place, slack = bands.signatures(tokens)
                    places.append(place)
                    slacks.append(slack)
                    found.append(own)
                    owners.append(np.full(len(own), ids[row], dtype=np.int64))
                    sizes.append(np.full(len(own), len(tokens), dtype=np.int32))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners)),
                                                      pa.array(np.concatenate(sizes)), pa.array(np.concatenate(places)),
                                                      pa.array(np.concatenate(slacks))], ["signature", "id", "size", "band", "slack"])

    return texts.select("id", "text").mapInArrow(lean(run), "signature long, id long, size int, band int, slack int")


def _met(index: DataFrame) -> DataFrame:
    """Each signature and id, once, where the signature has other ids, with ``lead``, the smallest of them all."""
    bucket = Window.partitionBy("signature").orderBy("id")
    return (index.select("signature", "id", F.first("id").over(bucket).alias("lead"), F.lead("id").over(bucket).alias("next"))
            .where("next <> id or next is null and lead <> id").drop("next"))


def stand_ins(sets: DataFrame, copies: DataFrame) -> DataFrame:
    """Those of ``copies`` (a, b) in which b can stand for a: neither key has rows with other sets as well."""
    several = sets.groupBy("id").agg(F.min("high").alias("first"), F.max("high").alias("last")).where("first <> last").select("id")
    return copies.join(several.withColumnRenamed("id", "a"), "a", "left_anti").join(several.withColumnRenamed("id", "b"), "b", "left_anti").select("a", "b")


def shared_combinations(index: DataFrame, sets: DataFrame, copies: DataFrame) -> DataFrame:
    """Signature, id and lead of all combinations through which documents may be linked.

    Linked sets share several combinations.  Documents that share fewer, with
    all others together, met by chance and are left out.  Equal sets meet in all
    their combinations, so one of them stands for all ``copies`` (a, b).
    """
    least = sets.groupBy("id").agg(F.min("even").alias("even"), F.min("odd").alias("odd"))
    own, odd = Window.partitionBy("id"), F.col("signature").bitwiseAND(1)
    counted = (stored(_met(index).drop("lead"), "combinations").withColumn("n_odd", F.sum(odd).over(own)).withColumn("n", F.count(F.lit(1)).over(own)).join(least, "id"))
    enough = counted.where(F.when(odd == 1, F.col("n_odd") >= F.col("odd")).otherwise(F.col("n") - F.col("n_odd") >= F.col("even")))
    return _met(enough.join(stand_ins(sets, copies), F.col("id") == F.col("a"), "left").select("signature", F.coalesce("b", "id").alias("id")))


def _presence(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the hash of every id has its bit set."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    rows = (ids.select(F.floor(place / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return bits


def only_named(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is in ``ids``, and a few others, found without shuffling any text."""
    bits = texts.sparkSession.sparkContext.broadcast(_presence(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            kept = (bits.value[place // 64] >> (place % 64)) & 1
            yield batch.select([0, 1]).filter(pa.array(kept.astype(bool)))

    return texts.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("place")).where("id is not null").mapInArrow(lean(run), "id long, text binary")


def verify(texts: DataFrame, pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Every candidate pair (a, b) with whether it is linked, by comparing the whole sets.

    With each pair come the sizes of both sets and ``differing``, the number of
    tokens that only one of them has.  ``edits`` lists those tokens where they
    are at most ``NEAR`` times as many as a linked pair may have.

    Texts that no pair names are left out by a bit map before anything is
    shuffled.  The partners of one document are split into groups, each with a
    copy of that document, so a hub of any size is spread over tasks.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK_GROUP).alias("parts"))
    members = pairs.join(groups, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), F.col("b").alias("id"))
    hubs = groups.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("a").alias("id"))
    roles = stored(members.union(hubs), "roles")
    needed = only_named(texts, roles.select("id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, group = np.zeros(0, dtype=np.uint64), None
        for batch in batches:
            a, part, ids = (batch.column(k).to_pylist() for k in range(3))
            rows, edits = [], []
            for block in text_blocks(batch.column(3)):
                for row, tokens in enumerate(shingle_sets(block, similarity.words), block.rows.start):
                    if (a[row], part[row]) != group:
                        group, hub = (a[row], part[row]), tokens  # the hub comes first in its group
                        continue
                    changed, sizes = np.setxor1d(hub, tokens, assume_unique=True), len(hub) + len(tokens)
                    linked = len(hub) > 0 and len(tokens) > 0 and similarity.within(len(changed), sizes)
                    rows.append((a[row], ids[row], linked, len(hub), len(tokens), len(changed)))
                    edits.append(changed.view(np.int64) if similarity.within(len(changed), sizes, NEAR) else None)
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, COMPARED)), pa.array(edits, pa.list_(pa.int64()))],
                                             ["a", "b", "linked", "a_size", "b_size", "differing", "edits"])

    placed = roles.join(needed, "id").select("a", "part", "id", "text")
    return (placed.repartition("a", "part").sortWithinPartitions("a", "part", F.col("id") != F.col("a"), "id")
            .mapInArrow(lean(compare), "a long, b long, linked boolean, a_size int, b_size int, differing int, edits array<long>"))


def shared_edits(compared: DataFrame, roots: DataFrame, similarity: Similarity) -> DataFrame:
    """Candidate pairs (a, b) of different components among the near variants of one hub.

    Let x differ from the hub h in more tokens than linked sets may, and let y be
    linked to x.  Then y differs from h in some of the same tokens, and these are
    more than (d + c * (|h| - |y|)) / 2 of the d tokens in which y and h differ, c
    being the share of both sizes in which linked sets may differ.  So the rest of
    y's differences, the most frequent ones, need not be looked up.
    """
    whole, part = similarity.den + similarity.num, similarity.den - similarity.num
    near = (compared.where("edits is not null").join(roots, F.col("b") == F.col("node"), "left")
            .select("a", "b", "linked", "differing", "edits", F.coalesce("root", "b").alias("root"),
                    F.expr(f"differing - cast(floor((differing * {whole} + {part} * (a_size - b_size)) / {2 * whole}) as int)").alias("needed")))
    near = stored(near, "variants")
    mixed = near.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("a")
    edits = stored(near.join(mixed, "a").select("a", "b", "linked", "root", "differing", "needed", F.explode("edits").alias("token")), "edits")
    frequent = edits.groupBy("a", "token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    own = Window.partitionBy("a", "b")
    common = stored(edits.join(frequent, ["a", "token"]).withColumn("rank", F.row_number().over(own.orderBy("df", "token")))
                    .withColumn("common", F.count(F.lit(1)).over(own)), "edits")
    # Differences that no other variant has come first in the order and find nobody.
    rare = common.where("rank <= needed - differing + common").select("a", "token", F.col("b").alias("other"), F.col("root").alias("other_root"))
    return (common.where("not linked").select("a", "token", "b", "root").join(rare, ["a", "token"]).where("root <> other_root")
            .select(F.least("b", "other").alias("a"), F.greatest("b", "other").alias("b")).distinct())


def central_variants(compared: DataFrame) -> DataFrame:
    """``a`` and ``center``: the near variant of hub ``a`` that is closest to what most of them have in common.

    Variants that are hubs by chance differ from all others in the same tokens,
    which then look like shared differences.  Hubs that are themselves the
    closest are left out.
    """
    near = compared.where("edits is not null").select("a", "b", "edits")
    variants = near.groupBy("a").agg(F.count(F.lit(1)).alias("variants")).where("variants > 2")
    # These are at most twice as many as the differences of one variant on average.
    usual = (near.select("a", F.explode("edits").alias("token")).groupBy("a", "token").agg(F.count(F.lit(1)).alias("df")).join(variants, "a")
             .where("2 * df > variants").groupBy("a").agg(F.collect_list("token").alias("usual")))
    closer = (near.join(usual, "a").select("a", "b", F.expr("size(edits) - 2 * size(array_intersect(edits, usual))").alias("farther")).where("farther < 0"))
    return closer.groupBy("a").agg(F.min(F.struct("farther", "b")).alias("best")).select("a", F.col("best.b").alias("center"))


def common_hubs(near: DataFrame) -> DataFrame:
    """Of the hubs that each ``id`` is a near variant of, the one with the most variants, as a struct that sorts it first.

    So the members of a large group get the same hub wherever they meet.
    """
    order = near.groupBy("hub").agg((-F.count(F.lit(1))).alias("order"))
    return near.join(order, "hub").groupBy("id").agg(F.min(F.struct("order", "hub")).alias("hub"))


def rare_combinations(texts: DataFrame, roots: DataFrame, homes: DataFrame, similarity: Similarity, extension: float = 2.0) -> DataFrame:
    """Candidate pairs (a, b) of different components, by the rarest combinations of each document.

    ``homes`` names a hub that a document is a near variant of, as ``id`` and
    ``home``.  Variants of one home are left to ``shared_edits``, which finds all
    links between them.

    With more classes linked sets agree in many of them, so each set may leave
    its most frequent combinations out: of those it shares with others only a
    prefix in order of frequency is looked up.  Variants of one text that are
    not similar enough to be linked differ in most classes and rarely meet.
    Documents that share a long passage meet in many combinations; those with
    the same members count as one.
    """
    each = Window.partitionBy("signature")
    own = Window.partitionBy("id", "band")
    shared = index_combinations(texts, similarity, extension).withColumn("df", F.count(F.lit(1)).over(each)).where("df > 1")
    prefix = (shared.withColumn("rank", F.row_number().over(own.orderBy("df", "signature"))).withColumn("shared", F.count(F.lit(1)).over(own))
              .where("rank <= slack + shared").select("signature", "id", "size"))
    placed = (prefix.join(roots, F.col("id") == F.col("node"), "left").join(homes, "id", "left")
              .select("signature", "id", "size", F.coalesce("root", "id").alias("root"), "home"))
    # Should two sets of members have the same sum, their documents only meet in vain.
    members = F.sum(F.shiftright(F.xxhash64("id"), 30)).over(each)
    mixed = stored(placed.select("*", F.min("root").over(each).alias("low"), F.max("root").over(each).alias("high"), members.alias("members"))
                   .where("low < high").select("members", "id", "size", "root", "home").distinct(), "mixed")
    other = mixed.select("members", *[F.col(c).alias(f"other_{c}") for c in ("id", "size", "root", "home")])
    alike = f"{similarity.den} * least(size, other_size) >= {similarity.num} * greatest(size, other_size)"
    return (mixed.join(other, "members").where("root < other_root and coalesce(home <> other_home, true)").where(alike)
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())


def link_documents(docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, n_shingles and component_id, the smallest key reachable by links.

    Keys are integers.  Rows with a null key are returned with a null component
    and link with nothing; rows without words have size 0 and are components of
    their own.  Repeated rows of one key each keep a row.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sets = stored(describe_sets(texts, similarity), "shingle-sets")
    filled = sets.where("size > 0 and id is not null")
    equal = filled.groupBy("size", "high", "low").agg(F.min("id").alias("b"))
    copies = stored(filled.join(equal, ["size", "high", "low"]).select(F.col("id").alias("a"), "b").where("a <> b").distinct(), "copies")

    shared = stored(shared_combinations(index_combinations(texts.where("id is not null"), similarity), filled, copies), "buckets")
    first = stored(shared.where("lead <> id").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
    compared = stored(verify(texts, first, similarity), "compared")
    links = stored(compared.where("linked").select("a", "b").union(copies), "links")
    roots = connected_components(links)

    # Links still missing can only be in buckets whose documents are not all connected.
    placed = stored(shared.select("signature", "id").join(roots, F.col("id") == F.col("node"), "left")
                    .select("signature", "id", F.coalesce("root", "id").alias("root")), "placed")
    # Each gets as its hub the document in the middle of its members' near variants, often the text they all come from.
    centers = stored(central_variants(compared), "centers")
    hubs = stored(common_hubs(compared.where("edits is not null").join(centers, "a", "left").select(F.coalesce("center", "a").alias("hub"), F.col("b").alias("id"))), "hubs")
    mixed = (placed.join(hubs, "id", "left").groupBy("signature")
             .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min(F.coalesce("hub", F.struct(F.lit(0).cast("long").alias("order"), F.col("id").alias("hub")))).alias("hub"))
             .where("low < high").select("signature", F.col("hub.hub").alias("a")))
    held = stored(placed.join(mixed, "signature").select("a", F.col("id").alias("b")).where("a <> b").distinct(), "pairs")
    added = stored(verify(texts, held.join(first, ["a", "b"], "left_anti"), similarity), "compared")
    links = links.union(added.where("linked").select("a", "b"))
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(added.where("linked").select("a", "b")))
    compared = compared.join(held, ["a", "b"], "left_semi").union(added)
    # Of two linked sets either both are near variants of their bucket's hub, or both are this far from it.
    doubtful = stored(compared.where(similarity.apart("differing", "a_size + b_size", NEAR / 2)).select(F.col("b").alias("id")).distinct(), "doubtful")
    homes = common_hubs(compared.where("edits is not null").select(F.col("a").alias("hub"), F.col("b").alias("id"))).select("id", F.col("hub.hub").alias("home"))
    candidates = rare_combinations(only_named(texts, doubtful), roots, homes, similarity).union(shared_edits(compared, roots, similarity)).distinct()
    second = stored(candidates.join(first, ["a", "b"], "left_anti"), "pairs")
    more = stored(verify(texts, second, similarity).where("linked").select("a", "b"), "links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))
    return sets.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"))
