"""Phrases whose words occur together far more often than apart.

Phrases are counted by dynamic itemset counting.  The documents are dealt into
shards, which are scanned in turn, over and over.  The first cycle counts words.
As soon as both phrases inside a longer one (all words but the last, all but the
first) have reached the threshold, the longer one is counted too, from the next
shard on and for one full cycle, while shorter ones are still being completed.  So
phrases of all lengths are counted in the same scans, and those that can't reach
the threshold hardly at all.

Which phrases have reached it is told to the scans by bit maps.  A bit may belong
to several phrases; then a phrase is counted in vain, but never wrongly, since the
counts themselves are kept by all words of a phrase.  A task counts what it
reads before anything is shuffled, as packed columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cohortmatch.llm.storage import stored
from cohortmatch.llm.words import LOWER, TextBlock, mix, text_blocks
from cohortmatch.llm.workers import give_back, lean

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_BREAK = np.isin(np.arange(256), list(BREAKS))
_GAP = np.isin(np.arange(256), list(SPACES + BREAKS))
NEVER = 1 << 20
#: Phrases that a task gathers before it counts and packs them, and that one group of counts should hold.
GATHERED, PER_PART = 1_500_000, 500_000
#: Rows of spelled words that a task gathers before it adds them up.
SPELLED = 300_000
#: Bits for every phrase that reached the threshold; the bit map of a length never takes more than 8 MB.
BITS_EACH, MOST_BITS = 16, 1 << 26
COUNTS = "words array<long>, n long, key long, lang string, text string"


def _names(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def _key(columns: list[np.ndarray]) -> np.ndarray:
    key = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        key = mix(key ^ column)
    return key


def _since(key: np.ndarray, reached: dict[int, np.ndarray]) -> np.ndarray:
    """The step from which on each phrase is known to have reached the threshold."""
    step = np.full(len(key), NEVER, dtype=np.int32)
    for at in sorted(reached, reverse=True):
        bits = reached[at]
        place = key & np.uint64(len(bits) * 64 - 1)
        step[(bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1] = at
    return step


def _counted(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct rows of parallel columns in order, where each first stood, and how often it occurs."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), dtype=bool)
    for k, column in enumerate(columns):
        columns[k] = column = column[order]
        new[1:] = (column[1:] != column[:-1]) | (new[1:] if k else False)
    first = np.flatnonzero(new)
    return [c[first] for c in columns], order[first], np.diff(np.append(first, len(order)))


def _pack(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


class _Gatherer:
    """Phrases of one length that became active at one step, until they are counted and packed."""

    def __init__(self, length: int, since: int, parts: int):
        self.length, self.since, self.parts = length, since, parts
        self.blocks: list[list[np.ndarray]] = []
        self.size = 0

    def add(self, columns: list[np.ndarray]) -> None:
        self.blocks.append(columns)
        self.size += len(columns[0])

    def packed(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        columns, _, n = _counted([np.concatenate(c) for c in zip(*self.blocks)])
        self.blocks, self.size = [], 0
        yield from _dealt(self.length, self.since, self.parts, pa.table([*columns, n.astype(np.uint32)], [*_names(self.length), "n"]))


def _dealt(length: int, since: int, parts: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Counts as one packed row for each part; a phrase is always in the same part."""
    part = (_key([rows.column(c).to_numpy() for c in _names(length)]) >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    rows = rows.take(pa.array(order))
    for p in np.flatnonzero(np.diff(edges)):
        packed = _pack(rows.slice(edges[p], edges[p + 1] - edges[p]))
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in ((length, pa.int32()), (since, pa.int32()), (p, pa.int32()), (packed, pa.binary()))],
                                         ["length", "since", "part", "packed"])


def _spelled(block: TextBlock, word: np.ndarray, langs: pa.Array, owner: np.ndarray) -> pa.Table:
    """The distinct words of a block with their counts, languages and spelling."""
    (word,), first, n = _counted([word])
    sizes = (block.ends - block.starts)[first]
    ends = np.cumsum(sizes)
    letters = np.arange(ends[-1] if len(ends) else 0) + np.repeat(block.starts[first] - (ends - sizes), sizes)
    text = pa.Array.from_buffers(pa.large_utf8(), len(first), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(LOWER[block.data[letters]])])
    return pa.table([word, langs.take(pa.array(owner[first])), text, n.astype(np.int64)], ["w0", "lang", "text", "n"])


def _summed(rows: pa.Table, keys: list[str]) -> pa.Table:
    summed = rows.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return summed.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def scan(texts: DataFrame, step: int, cycle: int, longest: int, reached: dict[int, dict[int, np.ndarray]], parts: tuple[int, int]) -> DataFrame:
    """Count the phrases that are active at ``step`` in one shard.

    ``texts`` has lang, a hash of it and text.  ``reached`` holds, for each length,
    bit maps of the phrases that had reached the threshold before a step; a longer phrase
    is counted for ``cycle`` steps from the one at which both its parts are known.
    Returns packed counts: length, since, part, packed.
    """
    shared = texts.sparkSession.sparkContext.broadcast(reached)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, gathered, spelled = shared.value, {}, []
        for batch in batches:
            for block in text_blocks(batch.column(2), gaps=_GAP):
                if not len(block.starts):
                    continue
                owner = np.repeat(np.arange(block.documents), np.diff(block.first_word))
                lang = batch.column(1).to_numpy()[block.rows].view(np.uint64)
                word = mix(block.word_hashes() ^ lang[owner])
                if step < cycle:
                    spelled.append(_spelled(block, word, batch.column(0).slice(block.rows.start, block.documents), owner))
                    if sum(map(len, spelled[1:])) > SPELLED:
                        spelled = [_summed(pa.concat_tables(spelled), ["w0", "lang", "text"])]
                piece = np.cumsum(_BREAK[block.data], dtype=np.int32)[block.starts]
                joined = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
                whole, since = np.ones(len(word), dtype=bool), None
                for length in range(2, longest + 1):
                    if length - 1 not in known or len(word) < length:
                        break
                    # Phrases one word shorter, by the place where they begin.
                    short = _key([word[i:len(word) - length + 2 + i] for i in range(length - 1)])
                    since = _since(short, known[length - 1])
                    whole = whole[:-1] & joined[length - 2:]
                    active = np.maximum(since[1:], since[:-1])
                    for at in range(max(step - cycle + 1, 0), step + 1):
                        begin = np.flatnonzero(whole & (active == at))
                        if len(begin):
                            group = gathered.setdefault((length, at), _Gatherer(length, at, parts[1]))
                            group.add([word[begin + i] for i in range(length)])
                if sum(group.size for group in gathered.values()) > GATHERED:
                    for group in gathered.values():
                        yield from group.packed()
        for group in gathered.values():
            yield from group.packed()
        if spelled:
            yield from _dealt(1, 0, parts[0], _summed(pa.concat_tables(spelled), ["w0", "lang", "text"]))

    return texts.mapInArrow(lean(run), "length int, since int, part int, packed binary")


def merge(packed: DataFrame, length: int, least: int) -> DataFrame:
    """Phrases of one length that occur ``least`` times or more, with a hash that bit maps use.

    For single words come language and spelling, and one row without a word for
    each language, which counts all the rarer ones.
    """

    def run(group: pa.Table) -> pa.Table:
        give_back()  # what the group before left
        keys = _names(length) + ["lang", "text"] * (length == 1)
        rows = _summed(pa.concat_tables(pa.ipc.open_stream(p).read_all() for p in group.column("packed").to_pylist()), keys)
        n = rows.column("n").to_numpy()
        often = rows.filter(pa.array(n >= least))
        columns = [often.column(c).to_numpy() for c in _names(length)]
        flat = np.stack(columns, axis=1).ravel().view(np.int64)
        words = pa.ListArray.from_arrays(pa.array(np.arange(len(often) + 1, dtype=np.int32) * length), pa.array(flat))
        none = pa.nulls(len(often), pa.string())
        out = pa.table([words, often.column("n").cast(pa.int64()), _key(columns).view(np.int64),
                        often.column("lang").cast(pa.string()) if length == 1 else none, often.column("text").cast(pa.string()) if length == 1 else none],
                       ["words", "n", "key", "lang", "text"])
        if length > 1:
            return out
        rare = _summed(rows.filter(pa.array(n < least)).select(["lang", "n"]), ["lang"])
        rest = pa.table([pa.nulls(len(rare), words.type), rare.column("n").cast(pa.int64()), pa.nulls(len(rare), pa.int64()),
                         rare.column("lang").cast(pa.string()), pa.nulls(len(rare), pa.string())], out.schema)
        return pa.concat_tables([out, rest])

    return packed.where(F.col("length") == length).select("part", "packed").groupBy("part").applyInArrow(run, COUNTS)


def bit_map(keys: DataFrame) -> np.ndarray:
    """A bit for the hash of every row; the size follows from their number, up to a fixed most."""
    bits = 1 << 16
    while bits < MOST_BITS and bits < BITS_EACH * keys.count():
        bits *= 2
    place = F.col("key").bitwiseAND(F.lit(bits - 1))
    rows = (keys.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(bits // 64, dtype=np.int64)
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint64)


def count_phrases(docs: DataFrame, least: int = 10, longest: int = 3, shards: int = 2, key: str = "doc_id", text: str = "text",
                  lang: str = "lang") -> list[DataFrame]:
    """Per length from 1 to ``longest``: all phrases that occur ``least`` times or more in a language.

    Each has ``words`` (hashes that differ between languages) and ``n``.  Words also
    have ``lang`` and ``text``; a row without words counts a language's rarer ones.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("tongue"), F.col(text).cast("binary").alias("text"),
                        F.pmod(F.xxhash64(key), F.lit(shards)).alias("shard"))
    spark = docs.sparkSession
    parts = (int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    reached: dict[int, dict[int, np.ndarray]] = {}
    scans: list[tuple[int, DataFrame]] = []
    found: dict[tuple[int, int], DataFrame] = {}
    for step in range(longest * shards):
        shard = texts.where(F.col("shard") == step % shards).drop("shard")
        scans.append((step, stored(scan(shard, step, shards, longest, reached, parts), "phrase-counts")))
        for length in range(1, longest + 1):
            # Phrases that became active together are complete after one cycle.
            active = [0] if length == 1 else sorted(at for at in reached.get(length - 1, {}) if at <= step)
            active = [at for at in active if at <= step < at + shards]
            complete = step - shards + 1
            for at in active:
                if length == longest and at != complete:
                    continue
                packed = None
                for when, rows in scans:
                    if at <= when:
                        rows = rows.where(F.col("since") == at)
                        packed = rows if packed is None else packed.union(rows)
                found[length, at] = stored(merge(packed, length, least), "phrases")
            if active and length < longest:
                known = found[length, active[0]]
                for at in active[1:]:
                    known = known.union(found[length, at])
                reached.setdefault(length, {})[step + 1] = bit_map(known.where("key is not null").select("key"))
        if step == 0:
            words = found[1, 0].agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] * shards
            parts = (parts[0], 1 + int(words) // PER_PART)
    tables = []
    for length in range(1, longest + 1):
        table = spark.createDataFrame([], COUNTS)
        for (size, _), rows in found.items():
            if size == length:
                table = table.union(rows)
        tables.append(table)
    return tables


def _lowest_cut(phrases: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """Phrases with l, r and score of the cut that scores lowest; of equal ones the first."""
    cuts = phrases.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"),
                       F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    joined = (cuts.join(counts.select(F.col("words").alias("head"), F.col("n").alias("l")), "head")
              .join(counts.select(F.col("words").alias("tail"), F.col("n").alias("r")), "tail"))
    exact = F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000BD) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    return joined.groupBy("words", "a").agg(F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000, shards: int = 2, key: str = "doc_id", text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases by how much more often their words occur together than apart.

    A phrase stays within a piece of text without punctuation or line ends and
    occurs ``least`` times or more.  Its score is a * a / (l * r) in millionths,
    rounded down: ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut that
    scores lowest.  Phrases that are mostly (half the time or more) part of one
    longer phrase are left out.  Equal scores are ordered by ``a`` and then by the
    phrase itself.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    Null texts are empty, rows without a language belong to ``und``, repeated rows
    count again.  Without a frequent phrase the result is empty.
    """
    tables = count_phrases(docs, least, longest, shards, key, text, lang)
    totals = tables[0].groupBy("lang").agg(F.sum("n").alias("all_words"))
    spelling = tables[0].where("words is not null").select(F.col("words")[0].alias("word"), "lang", "text")
    counts = tables[0].where("words is not null").select("words", "n")
    for table in tables[1:]:
        counts = counts.union(table.select("words", "n"))
    phrases = counts.where("size(words) > 1")
    inner = phrases.where("size(words) > 2").select("n", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))")).alias("words"))
    covered = inner.groupBy("words").agg(F.max("n").alias("longer"))
    scored = (_lowest_cut(phrases, counts, longest).join(covered, "words", "left").where("longer is null or 100 * longer < 50 * a").drop("longer")
              .join(spelling.select("word", "lang"), F.col("words")[0] == F.col("word")).drop("word"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Phrases that tie with the last one may still come before it, so all of them are spelled out.
    kept = stored(scored.withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top).drop("rank"), "collocations")
    spelled = (kept.select("words", F.posexplode("words").alias("at", "word")).join(spelling.select("word", "text"), "word")
               .groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.join(spelled, "words").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score"))
