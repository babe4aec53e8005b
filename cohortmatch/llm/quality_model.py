"""Ordinal quality classifier on graded ratings.

All grades share one weight vector over hashed text features; ordered
thresholds cut the latent scale into grades (a cumulative logit link).  The
model gives a document's expected grade and the probability of each grade or
better, by which documents are selected.

Features are hashed byte trigrams of the whole text as written (case and signs
matter for quality) and the share of words that repeat the word before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortmatch.llm.words import TextBlock, text_blocks
from cohortmatch.llm.workers import lean

#: Documents whose features are held at once, however short they are.
BLOCK_DOCUMENTS = 1000


def features(block: TextBlock, bits: int) -> np.ndarray:
    """One row per document of square roots of shares; all zero for an empty text."""
    docs, width = block.documents, 1 << bits
    lengths = np.diff(block.offsets)
    out = np.zeros((docs, width + 1), dtype=np.float32)
    if len(block.data) >= 3:
        data = block.data.astype(np.uint32)
        code = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(32 - bits)
        owner = np.repeat(np.arange(docs), lengths)
        inside = owner[:-2] == owner[2:]
        cells = owner[:-2][inside] * width + code[inside]
        counts = np.bincount(cells, minlength=docs * width).reshape(docs, width)
        out[:, :width] = np.sqrt(counts / np.maximum(lengths - 2, 1)[:, None])
    hashes = block.word_hashes()
    if len(hashes) > 1:
        same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        same[block.first_word[:-1][block.first_word[:-1] < len(same)]] = False
        sums = np.concatenate([[0], np.cumsum(same)])
        repeats = sums[block.first_word[1:]] - sums[block.first_word[:-1]]
        out[:, width] = np.sqrt(repeats / np.maximum(np.diff(block.first_word), 1))
    return out


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(x @ weights - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray
    bits: int

    def tails(self, x: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up, or better."""
        latent = (x @ self.weights)[:, None] - self.thresholds[None, :]
        return 1 / (1 + np.exp(-np.clip(latent, -30, 30)))


def fit(x: np.ndarray, grades: np.ndarray, levels: int, bits: int, steps: int = 400, ridge: float = 2e-3) -> OrdinalModel:
    """Maximum likelihood by full-batch Adam on standardised features.

    Thresholds stay ordered because they are a start plus positive gaps.
    """
    centre = x.mean(axis=0)
    spread = x.std(axis=0) + 1e-3
    z = (x - centre) / spread
    rows, width = z.shape
    shares = np.clip([(grades > k).mean() for k in range(levels - 1)], 1e-3, 1 - 1e-3)
    cuts = -np.log(shares / (1 - shares))
    free = np.concatenate([np.zeros(width), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    m, v = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        w, gaps = free[:width], np.exp(free[width + 1:])
        theta = free[width] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = 1 / (1 + np.exp(-np.clip((z @ w.astype(np.float32))[:, None] - theta, -30, 30)))
        upper = np.column_stack([np.ones(rows), above])[np.arange(rows), grades]
        lower = np.column_stack([above, np.zeros(rows)])[np.arange(rows), grades]
        # Gradient of the log likelihood in the latent value and in each threshold.
        latent = 1 - upper - lower
        share = 1 / np.maximum(upper - lower, 1e-9)
        by_cut = np.zeros(levels - 1)
        slope = above * (1 - above)
        for k in range(levels - 1):
            by_cut[k] = (slope[:, k] * share * ((grades == k).astype(float) - (grades == k + 1))).mean()
        gradient = np.concatenate([z.T @ latent.astype(np.float32) / rows - ridge * w, [by_cut.sum()],
                                   [by_cut[k + 1:].sum() * gaps[k] for k in range(levels - 2)]])
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        free = free + 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    weights = free[:width] / spread
    theta = free[width] + np.concatenate([[0.0], np.cumsum(np.exp(free[width + 1:]))])
    return OrdinalModel(weights.astype(np.float32), theta + centre @ weights, bits)


def train(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade",
          levels: int = 3, max_rated: int = 6_000, bits: int = 11) -> OrdinalModel:
    """Fit on at most ``max_rated`` rated documents, chosen by a hash of the key.

    Null grades and keys are left out; of several ratings of a key the highest
    counts.  Without ratings every grade is equally likely for every text.
    """
    chosen = (ratings.where(F.col(grade).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(grade).cast("int").alias("__grade"))
              .orderBy(F.xxhash64(F.col(key), F.lit(5)), key).limit(max_rated))
    # The rated rows are bounded by max_rated, so they can go to every executor.
    sample = docs.select(F.col(key), F.col(text).cast("binary").alias("__text")).join(F.broadcast(chosen), key)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades = batch.column("__grade")
            for block in text_blocks(batch.column("__text"), most=BLOCK_DOCUMENTS):
                rows = features(block, bits).astype(np.float16)
                yield pa.RecordBatch.from_arrays([grades[block.rows.start:block.rows.stop], pa.array([r.tobytes() for r in rows], pa.binary())], ["grade", "x"])

    table = sample.select("__grade", "__text").mapInArrow(lean(vectors), "grade int, x binary").toArrow()
    if not table.num_rows:
        return OrdinalModel(np.zeros((1 << bits) + 1, dtype=np.float32), np.log(np.arange(1, levels) / np.arange(levels - 1, 0, -1)), bits)
    x = np.frombuffer(b"".join(table.column("x").to_pylist()), dtype=np.float16).reshape(table.num_rows, -1).astype(np.float32)
    return fit(x, np.clip(table.column("grade").to_numpy(), 0, levels - 1), levels, bits)


def grade_documents(docs: DataFrame, model: OrdinalModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with its expected grade and tail probabilities.

    ``at_least[k]`` is the probability of grade k + 1 or better.  Null texts are
    graded as empty ones; repeated rows each keep a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for block in text_blocks(batch.column(1), most=BLOCK_DOCUMENTS):
                tails = model.tails(features(block, model.bits)).astype(np.float64)
                offsets = np.arange(0, tails.size + 1, tails.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [keys[block.rows.start:block.rows.stop], pa.array(tails.sum(axis=1)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(tails.ravel()))], ["key", "expected_grade", "at_least"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(docs[key], docs[text].cast("binary").alias("__text"))
            .mapInArrow(lean(run), f"key {kind}, expected_grade double, at_least array<double>").withColumnRenamed("key", key))


def keep_documents(docs: DataFrame, model: OrdinalModel, grade: int = 1, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, unchanged, whose probability of ``grade`` or better is at least ``least``."""
    fields = docs.schema
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at), most=BLOCK_DOCUMENTS):
                kept = model.tails(features(block, model.bits))[:, grade - 1] >= least
                yield batch.slice(block.rows.start, block.documents).filter(pa.array(kept))

    return docs.mapInArrow(lean(run), fields)
