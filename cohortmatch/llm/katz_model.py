"""Katz back-off language model over words, and scores of whole texts.

Counts of words and of word pairs cover every training document.  Low counts
are discounted by the Good-Turing estimate; what a context gives up is shared
among the words not seen after it, in proportion to their own probability.  The
back-off weight is computed from the seen pairs of each context, so that the
probabilities after every context add up to one.

Word pairs hardly repeat, so their number grows like the texts.  They are kept
in cells of a grid, by context in one direction and by word in the other, which
splits the pairs of frequent words over many cells; the grid grows with the
training texts.  A task packs the pairs of many documents into one row per cell
before anything is shuffled.  To score texts, their pairs meet the model cell by
cell, and only sums per document travel on.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from cohortmatch.llm.storage import stored
from cohortmatch.llm.words import TextBlock, text_blocks
from cohortmatch.llm.workers import give_back, lean

#: The end of a text is a word, and also what the first word of the next text follows.
END = np.uint64(2)
LARGE_COUNT = 5
#: Tokens that a task packs at once, and training tokens that a cell holds on average.
PACKED_TOKENS, CELL_TOKENS = 2_000_000, 4_000_000
#: Words that a task gathers before it sends them to the cells of their lines.
LINE_WORDS = 400_000
#: Steps in which the pairs of a cell are sorted.
COUNTED_RANGES = 16
#: What a packed row holds.
PAIRS, WORDS, CONTEXTS, TEXTS, IDS = range(5)
PACKED = "cell long, kind int, block long, data binary"


@dataclass
class KatzModel:
    """``words``: word, count, log_rest (its back-off weight as a context).

    ``cells`` has a row per cell of the grid: its pairs (``pairs``), by the places of
    their contexts and words among all those of the cell's lines, and the contexts
    and words that occur in them with their counts (``names``).
    """

    words: DataFrame
    cells: DataFrame
    side: int
    tokens: int
    types: int
    log_whole: float
    log_unknown: float
    word_factors: list[float]
    pair_factors: list[float]

    def pair_rows(self) -> DataFrame:
        """context, word and count of every pair."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for words, _, contexts, _, context, word, count in _cells(batches):
                yield _rows(context=contexts[context].view(np.int64), word=words[word].view(np.int64), count=count.astype(np.int64))

        return self.cells.select("names", "pairs").mapInArrow(lean(run), "context long, word long, count long")


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, integers in the smallest type that holds them; bytes of one rank lie together."""
    small = (a.astype(np.min_scalar_type(a.max())) if a.dtype.kind in "iu" and len(a) else a for a in arrays)
    raw = pickle.dumps([(a.dtype.str, np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes()) for a in small])
    return len(raw).to_bytes(5, "big") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> list[np.ndarray]:
    raw = pa.decompress(data[5:], decompressed_size=int.from_bytes(data[:5], "big"), codec="zstd", asbytes=True)
    return [np.frombuffer(b, dtype=np.uint8).reshape(np.dtype(t).itemsize, -1).T.copy().view(t).ravel() for t, b in pickle.loads(raw)]


def _steps(ordered: np.ndarray) -> np.ndarray:
    """The steps between sorted hashes, which take less room than the hashes."""
    return np.diff(ordered, prepend=np.uint64(0))


def _summed(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(steps, dtype=np.uint64)


def _used(places: np.ndarray, most: int) -> np.ndarray:
    """Which of the places 0 to ``most`` - 1 occur."""
    used = np.zeros(most, dtype=bool)
    used[places] = True
    return used


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Words, contexts and pairs of each cell, the pairs by their places among these words and contexts."""
    for batch in batches:
        for names, pairs in zip(batch.column("names"), batch.column("pairs")):
            words, word_counts, contexts, context_counts = _unpack(names.as_py())
            # Stored places count all words of the line, names are there for those in pairs.
            context, word, count = _unpack(pairs.as_py())
            context, word = ((np.cumsum(_used(p, int(p.max(initial=0)) + 1), dtype=np.uint32) - np.uint32(1))[p] for p in (context, word))
            yield [_summed(words), word_counts, _summed(contexts), context_counts, context, word, count]


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Document and word of every token; each text ends with an end token."""
    sizes = np.diff(block.first_word) + 1
    word = np.full(int(sizes.sum()), END, dtype=np.uint64)
    inner = np.ones(len(word), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    word[inner] = block.word_hashes()
    return np.repeat(np.arange(block.documents), sizes), word


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array | None, np.ndarray, np.ndarray]]:
    """Ids, and document and word of every token, of ``PACKED_TOKENS`` tokens at most or one block; documents are numbered from 0 each time."""
    ids, owners, tokens, documents = [], [], [], 0

    def joined() -> tuple[pa.Array | None, np.ndarray, np.ndarray]:
        # The parts are let go here, so that only the receiver holds the tokens while it works on them.
        out = pa.concat_arrays(ids) if ids else None, np.concatenate(owners), np.concatenate(tokens)
        for parts in (ids, owners, tokens):
            parts.clear()
        return out

    for batch in batches:
        for block in text_blocks(batch.column("text")):
            owner, token = _tokens(block)
            if tokens and sum(map(len, tokens)) + len(token) > PACKED_TOKENS:
                yield joined()
                documents = 0
            owners.append((owner + documents).astype(np.int32))
            tokens.append(token)
            documents += block.documents
            if "id" in batch.schema.names:
                # A copy, since a slice would keep the whole batch with its texts.
                ids.append(batch.column("id").take(pa.array(np.arange(block.rows.start, block.rows.stop))))
    if tokens:
        yield joined()


def count_words(texts: DataFrame) -> DataFrame:
    """word and count over all texts; blocks are counted before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, token in _gathered(batches):
            word, n = np.unique(token, return_counts=True)
            yield _rows(word=word.view(np.int64), n=n)

    return texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(lean(run), "word long, n long").groupBy("word").agg(F.sum("n").alias("count"))


def _line(hashes: np.ndarray, side: int, across: bool) -> np.ndarray:
    """The line of the grid that a context (down) or a word (across) belongs to."""
    return (hashes >> np.uint64(36 if across else 8)) % np.uint64(side)


def _coded(token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words in order, the place of each token's word among them, and the places from the most frequent word on."""
    order = np.argsort(token)
    ordered = token[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    words = ordered[new]
    del ordered
    code = np.empty(len(token), dtype=np.int32)
    code[order] = np.cumsum(new, dtype=np.int32) - 1
    return words, code, np.argsort(-np.diff(np.flatnonzero(new), append=len(token)), kind="stable")


def _pair_entries(code: np.ndarray, ranked: np.ndarray, owner: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """Place of the context, rank of the word and count of every pair in order; with ``owner`` once for each document that has it.

    All parts are put into one number, which is sorted in place.  It has room for
    them, as a block has either few tokens or a single document.
    """
    types = len(ranked)
    # Frequent words get small numbers, which take less room.
    number = np.empty(types, dtype=np.int32)
    number[ranked] = np.arange(types, dtype=np.int32)
    # The token before a text's first one is the end of the text before it.
    key = np.roll(code, 1).astype(np.int64)
    key *= types
    key += number[code]
    documents = 1 if owner is None else int(owner[-1]) + 1
    if owner is not None:
        key *= documents
        key += owner
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    n = np.diff(first, append=len(key)).astype(np.int32)
    key = key[first]
    del first
    if owner is not None:
        owner = (key % documents).astype(np.int32)
        key //= documents
    return (key // types).astype(np.int32), (key % types).astype(np.int32), n, owner


def _packed_pairs(texts: DataFrame, side: int, documents: bool) -> DataFrame:
    """The pairs of each block of texts, one row per cell; with ``documents`` also where each pair occurs.

    A block's documents are numbered.  Their ids travel in a row of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for ids, owner, token in _gathered(batches):
            contexts, code, ranked = _coded(token)
            del token
            context, word, n, owner = _pair_entries(code, ranked, owner if documents else None)
            del code
            words = contexts[ranked]
            cell = _line(contexts, side, False).astype(np.int32)[context]
            cell *= side
            cell += _line(words, side, True).astype(np.int32)[word]
            cell = cell.astype(np.min_scalar_type(side * side))
            order = np.argsort(cell, kind="stable")
            edges = np.append(0, np.cumsum(np.bincount(cell, minlength=side * side)))
            del cell
            for at in np.flatnonzero(np.diff(edges)):
                rows = order[edges[at]:edges[at + 1]]
                c, w = context[rows], word[rows]
                new = np.append(True, (c[1:] != c[:-1]) | (w[1:] != w[:-1]))
                own_contexts, c = np.unique(c[new], return_inverse=True)
                own_words, w = np.unique(w[new], return_inverse=True)
                parts = [_steps(contexts[own_contexts]), words[own_words], np.diff(c, prepend=0), w, n[rows]]
                if documents:
                    parts += [np.diff(np.append(np.flatnonzero(new), len(rows))), owner[rows]]
                yield _packed(int(at), TEXTS, number, _pack(*parts))
            if documents:
                sink = pa.BufferOutputStream()
                named = pa.RecordBatch.from_arrays([ids], ["id"])
                with pa.ipc.new_stream(sink, named.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(named)
                yield _packed(number % (side * side), IDS, number, sink.getvalue().to_pybytes())
            number += 1

    return texts.select(*(["id"] if documents else []), F.col("text").cast("binary").alias("text")).mapInArrow(lean(run), PACKED)


def _packed(cell: int, kind: int, block: int, data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"cell": [cell], "kind": pa.array([kind], pa.int32()), "block": [block], "data": pa.array([data], pa.binary())})


def _lines(words: DataFrame, side: int, across: bool) -> DataFrame:
    """word, count and log_rest of every line of the grid, sent to all cells of that line."""
    kind = WORDS if across else CONTEXTS

    def sent(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, count, rest = (np.concatenate([b.column(name).to_numpy() for b in batches]) for name in ("word", "count", "log_rest"))
        word = word.view(np.uint64)
        order = np.argsort(word)
        word, count, rest = word[order], count[order], rest[order]
        # Only a context needs its back-off weight.
        rest = np.zeros_like(rest) if across else rest
        line = _line(word, side, across)
        for at in np.unique(line):
            own = line == at
            data = _pack(_steps(word[own]), count[own], rest[own])
            for other in range(side):
                yield _packed(int(other * side + at if across else at * side + other), kind, 0, data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            gathered.append(batch)
            if sum(map(len, gathered)) >= LINE_WORDS:
                yield from sent(gathered)
                gathered = []
        if gathered:
            yield from sent(gathered)

    return words.select("word", "count", "log_rest").mapInArrow(lean(run), PACKED)


def _by_kind(rows: pa.Table, kind: int) -> Iterator[tuple[int, bytes]]:
    for k, block, data in zip(rows["kind"], rows["block"], rows["data"]):
        if k.as_py() == kind:
            yield block.as_py(), data.as_py()


def _dictionary(rows: pa.Table, kind: int) -> list[np.ndarray]:
    """Words of one direction in order, with their counts and back-off weights."""
    parts = [_unpack(data) for _, data in _by_kind(rows, kind)]
    if not parts:
        return [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)]
    word = np.concatenate([_summed(p[0]) for p in parts])
    order = np.argsort(word)
    return [word[order], np.concatenate([p[1] for p in parts])[order].astype(np.int64), np.concatenate([p[2] for p in parts])[order]]


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted ``known``; its length for values not in it."""
    if not len(known):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(known, wanted.astype(np.uint64)), len(known) - 1)
    return np.where(known[at] == wanted, at, len(known))


def _count_cell(rows: pa.Table) -> pa.Table:
    """All pairs of one cell with their counts over all training texts."""
    words, word_counts, _ = _dictionary(rows, WORDS)
    contexts, context_counts, _ = _dictionary(rows, CONTEXTS)
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for _, data in _by_kind(rows, TEXTS):
        own_contexts, own_words, steps, w, n = _unpack(data)
        keys.append(_places(contexts, _summed(own_contexts))[np.cumsum(steps, dtype=np.int64)] * len(words) + _places(words, own_words)[w])
        counts.append(n.astype(np.uint32))
    # Sorted a range of contexts at a time, which takes a fraction of the memory.
    found = []
    edges = np.linspace(0, len(contexts), COUNTED_RANGES + 1).astype(np.int64) * len(words)
    for low, high in zip(edges, edges[1:]):
        inside = [(k >= low) & (k < high) for k in keys]
        key, place = np.unique(np.concatenate([k[i] for k, i in zip(keys, inside)]), return_inverse=True)
        count = np.bincount(place, np.concatenate([n[i] for n, i in zip(counts, inside)]), len(key))
        found.append([*(part.astype(np.uint32) for part in np.divmod(key, max(len(words), 1))), count.astype(np.min_scalar_type(int(count.max(initial=0))))])
    del keys, counts, key, place, count, inside
    own_contexts, own_words = (_used(np.concatenate([part[k] for part in found]), len(known)) for k, known in enumerate((contexts, words)))
    names = _pack(_steps(words[own_words]), word_counts[own_words], _steps(contexts[own_contexts]), context_counts[own_contexts])
    del words, word_counts, contexts, context_counts
    # One column at a time, so that its parts can go.
    pairs = _pack(*(np.concatenate([part.pop(0) for part in found]) for _ in range(3)))
    give_back()
    return pa.table({"cell": rows["cell"][:1], "names": pa.array([names], pa.binary()), "pairs": pa.array([pairs], pa.binary())})


def discounts(of_count: dict[int, int]) -> list[float]:
    """Katz's factors for counts 1 to ``LARGE_COUNT`` from the number of n-grams with each count.

    Where the counts of counts are too few or uneven for an estimate between 0
    and 1, half a count is taken off instead.
    """
    n = [0.0] + [float(of_count.get(r, 0)) for r in range(1, LARGE_COUNT + 2)]
    large = (LARGE_COUNT + 1) * n[LARGE_COUNT + 1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, LARGE_COUNT + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - large) / (1 - large) if n[r] and large < 1 else 0.0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def discounted(count: np.ndarray, factors: list[float]) -> np.ndarray:
    """Counts after the discount; 0 stays 0 and large counts stay as they are."""
    table = np.array([1.0, *factors, 1.0])
    return count * table[np.minimum(count, LARGE_COUNT + 1)]


def _pair_probability(count: np.ndarray, context_count: np.ndarray, factors: list[float]) -> np.ndarray:
    # Every context gives up half a count at least, also where all its pairs are frequent.
    return discounted(count, factors) / (context_count + 0.5)


def _counts_of_counts(rows: DataFrame) -> dict[int, int]:
    return {r["count"]: r["n"] for r in rows.where(F.col("count") <= LARGE_COUNT + 1).groupBy("count").agg(F.sum("n").alias("n")).collect()}


def _summaries(cells: DataFrame, summary: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            yield summary(*cell)

    return cells.select("names", "pairs").mapInArrow(lean(run), schema)


def train(texts: DataFrame) -> KatzModel:
    """Fit on all rows of ``texts`` (a column ``text``); null texts count as empty ones.

    Without any row the model knows no word and gives every token probability 1.
    """
    words = stored(count_words(texts), "word-counts")
    tokens, types = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    of_count = _counts_of_counts(words.withColumn("n", F.lit(1)))
    factors = discounts(of_count)
    # Unknown words are one more type, which gets what the known ones give up (half a token at least).
    given_up = sum(r * of_count.get(r, 0) * (1 - factor) for r, factor in enumerate(factors, 1))
    unknown = max(given_up, 0.5) if tokens else 1.0
    whole = tokens - given_up + unknown

    side = max(1, math.ceil(math.sqrt(tokens / CELL_TOKENS)))
    plain = words.withColumn("log_rest", F.lit(0.0).cast("float"))
    parts = _packed_pairs(texts, side, documents=False).union(_lines(plain, side, True)).union(_lines(plain, side, False))
    cells = stored(parts.groupBy("cell").applyInArrow(_count_cell, "cell long, names binary, pairs binary"), "pair-counts")

    def repeats(words, word_counts, contexts, context_counts, context, word, count) -> pa.RecordBatch:
        value, n = np.unique(count, return_counts=True)
        return _rows(count=value.astype(np.int64), n=n.astype(np.int64))

    pair_factors = discounts(_counts_of_counts(_summaries(cells, repeats, "count long, n long")))

    def shares(words, word_counts, contexts, context_counts, context, word, count) -> pa.RecordBatch:
        """What the pairs of a context take, and what their words would take by themselves."""
        pair = _pair_probability(count, context_counts[context], pair_factors)
        alone = discounted(word_counts, factors)[word] / whole
        found = np.unique(context)
        return _rows(word=contexts[found].view(np.int64), pair=np.bincount(context, pair)[found], alone=np.bincount(context, alone)[found])

    sums = _summaries(cells, shares, "word long, pair double, alone double").groupBy("word").agg(F.sum("pair").alias("pair"), F.sum("alone").alias("alone"))
    log_rest = F.log10((1 - F.col("pair")) / F.greatest(1 - F.col("alone"), F.lit(unknown / whole)))
    weighted = stored(words.join(sums, "word").select("word", "count", log_rest.cast("float").alias("log_rest")), "words")
    return KatzModel(weighted, cells, side, int(tokens), int(types), math.log10(whole), math.log10(unknown / whole), factors, pair_factors)


def _score_cell(model: dict, rows: pa.Table) -> pa.Table:
    """For every block of texts, what the pairs of one cell add to each document."""
    context, word, count = next((_unpack(data) for _, data in _by_kind(rows, PAIRS)), [np.zeros(0, np.int64)] * 3)
    words, word_counts, _ = _dictionary(rows, WORDS)
    contexts, context_counts, rest = _dictionary(rows, CONTEXTS)
    width = len(words) + 1
    known = context.astype(np.int64) * width + word
    # One more place, for words and contexts that the model doesn't know.
    word_counts, context_counts, rest = np.append(word_counts, 0).astype(np.int64), np.append(context_counts, 0), np.append(rest, 0.0)
    own = np.where(word_counts > 0, np.log10(np.maximum(discounted(word_counts, model["word_factors"]), 1e-300)) - model["log_whole"], model["log_unknown"])
    base = np.log10((word_counts + 1) / (model["tokens"] + model["types"] + 1))
    out = [(block, IDS, data) for block, data in _by_kind(rows, IDS)]
    for block, data in _by_kind(rows, TEXTS):
        own_contexts, own_words, steps, w, n, spread, owner = _unpack(data)
        c = _places(contexts, _summed(own_contexts))[np.cumsum(steps, dtype=np.int64)]
        w = _places(words, own_words)[w]
        at = _places(known.view(np.uint64), (c * width + w).view(np.uint64))
        seen = at < len(known)
        score = rest[c] + own[w]
        if seen.any():
            score[seen] = np.log10(_pair_probability(count[at[seen]].astype(np.int64), context_counts[c[seen]], model["pair_factors"]))
        document, owner = np.unique(owner, return_inverse=True)
        sums = [np.bincount(owner, n * np.repeat(value, spread)) for value in (np.ones(len(w)), word_counts[w] > 0, base[w], score)]
        out.append((block, TEXTS, _pack(document, sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2], sums[3])))
    give_back()
    blocks, kinds, data = zip(*out) if out else ((), (), ())
    return pa.table({"block": pa.array(blocks, pa.int64()), "kind": pa.array(kinds, pa.int32()), "data": pa.array(data, pa.binary())})


def _score_block(rows: pa.Table) -> pa.Table:
    """The documents of one block with their sums over all cells."""
    ids = pa.ipc.open_stream(next(data for _, data in _by_kind(rows, IDS))).read_all()
    sums = np.zeros((4, len(ids)))
    for _, data in _by_kind(rows, TEXTS):
        document, *parts = _unpack(data)
        for total, part in zip(sums, parts):
            total[document] += part
    return pa.table({"id": ids["id"], "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3]})


def score(texts: DataFrame, model: KatzModel) -> DataFrame:
    """Per row of ``texts``: id, n_tokens, n_known, base_score and score, all over the whole text.

    ``base_score`` uses word counts plus one.  Null and empty texts are one end
    token; repeated and null ids each keep a row.
    """
    facts = {k: getattr(model, k) for k in ("tokens", "types", "log_whole", "log_unknown", "word_factors", "pair_factors")}
    pairs = model.cells.select("cell", F.lit(PAIRS).alias("kind"), F.lit(0).cast("long").alias("block"), F.col("pairs").alias("data"))
    parts = _packed_pairs(texts, model.side, documents=True).union(pairs)
    parts = parts.union(_lines(model.words, model.side, True)).union(_lines(model.words, model.side, False))
    sums = parts.groupBy("cell").applyInArrow(lambda rows: _score_cell(facts, rows), "block long, kind int, data binary")
    kind = texts.schema["id"].dataType.simpleString()
    return sums.groupBy("block").applyInArrow(_score_block, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
