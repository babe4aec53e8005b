"""Token ids in training order, as fixed-stride shards of binary sequences.

Whole texts are tokenised with a given public vocabulary and packed into
sequences of one length, each text followed by an end token.  The sequences are
written once in the order they are made, which numbers them from 0 without
gaps.  A keyed Feistel permutation, walked until it lands inside the numbers in
use, gives every sequence its slot in the training order.  Range partitions of
the slots then hold whole shards of equally many sequences, so a reader finds
any slot by division and resumes from there.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortmatch.llm.words import mix
from cohortmatch.llm.workers import lean
from cohortmatch.session import work_folder

# How byte-level BPE vocabularies of this kind cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "tokens binary, n_tokens int, doc_ids array<long>, doc_starts array<int>"


@dataclass
class Vocabulary:
    """Ranks of a byte-level vocabulary and the id that ends a text."""

    ranks: dict[bytes, int]
    end: int
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Read a .tiktoken rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return cls(ranks, max(ranks.values()) + 1)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("corpus", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})


class WordEncoder(dict):
    """Token ids of what follows a space, up to the next one; remembered, since most words recur."""

    def __init__(self, vocabulary: Vocabulary, most: int = 200_000):
        super().__init__()
        self.encode_ordinary = vocabulary.encoding().encode_ordinary
        self.number, self.most = "H" if vocabulary.dtype.itemsize == 2 else "I", most

    def whole(self, text: str) -> bytes:
        ids = self.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}{self.number}", *ids)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("this space belongs to a longer run of white space")
        ids = self.whole(" " + word)
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of the whole text as little-endian bytes.

        The pattern always cuts before a space that a word follows.  Texts with
        longer runs of white space are encoded in one piece.
        """
        first, *words = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, words))
        except ValueError:
            return self.whole(text)


def pack_sequences(docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fixed-length sequences of the tokens of all rows, in the order tasks read them.

    Each row names the documents in it and where they begin or go on.  The last
    sequence of a task is filled up with end tokens beyond ``n_tokens``.  Null
    and empty texts give one end token.
    """
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary.ranks, vocabulary.end, vocabulary.pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*sent.value)
        encoder, width = WordEncoder(vocabulary), vocabulary.dtype.itemsize
        end = np.array([vocabulary.end], dtype=vocabulary.dtype).tobytes()
        size = length * width
        ready: list[tuple] = []
        buffer, ids, starts = bytearray(), [], []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in ready], pa.binary()), pa.array([r[1] for r in ready], pa.int32()),
                 pa.array([r[2] for r in ready], pa.list_(pa.int64())), pa.array([r[3] for r in ready], pa.list_(pa.int32()))],
                ["tokens", "n_tokens", "doc_ids", "doc_starts"])
            ready.clear()
            return out

        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoder.encode(body.as_py() or "") + end
                at = 0
                while at < len(tokens):
                    ids.append(doc)
                    starts.append(len(buffer) // width)
                    part = tokens[at:at + size - len(buffer)]
                    buffer += part
                    at += len(part)
                    if len(buffer) == size:
                        ready.append((bytes(buffer), length, ids, starts))
                        buffer, ids, starts = bytearray(), [], []
                if len(ready) >= 500:
                    yield flush()
        if buffer:
            ready.append((bytes(buffer) + end * ((size - len(buffer)) // width), len(buffer) // width, ids, starts))
        if ready:
            yield flush()

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(lean(run), SCHEMA)


def permute(numbers: np.ndarray, count: int, seed: int, rounds: int = 6) -> np.ndarray:
    """A keyed bijection of 0..count-1.

    The Feistel network works on pairs of digits of base ``side``, whose square
    is the least one not below ``count``; numbers that land outside walk on
    along their cycle until they are inside.
    """
    side = np.uint64(max(1, int(np.ceil(np.sqrt(count)))))
    while int(side) ** 2 < count:
        side += np.uint64(1)
    out = numbers.astype(np.uint64)
    open_ = np.arange(len(out))
    while len(open_):
        left, right = out[open_] // side, out[open_] % side
        for turn in range(rounds):
            salt = np.uint64((seed * 1_000_003 + turn) % (1 << 64))
            left, right = right, (left + mix(right ^ mix(np.array([salt]))) % side) % side
        out[open_] = left * side + right
        open_ = open_[out[open_] >= count]
    return out.astype(np.int64)


def training_order(docs: DataFrame, vocabulary: Vocabulary, length: int = 2048, per_shard: int = 1024, seed: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """All sequences with slot, shard and position, sorted by slot within range partitions.

    Slots run from 0 without gaps; shard and position are slot divided by
    ``per_shard``.  An empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    folder = work_folder(spark, "sequences")
    pack_sequences(docs, vocabulary, length, key, text).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.schema(SCHEMA).parquet(folder)
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    # One row per written file: the numbers of its sequences follow those of the files before it.
    counts = sorted(tuple(r) for r in stored.groupBy(file.alias("file")).count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in counts], dtype=np.int64)])
    total = int(before[-1])
    firsts = spark.createDataFrame([(f, int(b)) for (f, _), b in zip(counts, before)], "file string, first long")

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), total, seed))

    shards = max(1, -(-total // per_shard))
    parts = min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards // 64))
    numbered = (stored.select("*", file.alias("file"), row.alias("row")).join(F.broadcast(firsts), "file")
                .withColumn("slot", slot(F.col("first") + F.col("row"))).withColumn("shard", F.floor(F.col("slot") / per_shard)))
    ranged = numbered.repartitionById(parts, F.floor(F.col("shard") * parts / shards).cast("int"))
    return (ranged.sortWithinPartitions("slot")
            .select("slot", "shard", (F.col("slot") % per_shard).alias("position"), "n_tokens", "doc_ids", "doc_starts", "tokens"))


def write_shards(sequences: DataFrame, path: str) -> None:
    """Write one folder per shard; each shard is one file in slot order."""
    sequences.write.partitionBy("shard").option("compression", "zstd").parquet(path)


def read_from(spark: SparkSession, path: str, slot: int, per_shard: int = 1024) -> DataFrame:
    """The sequences from a slot on; only the shards that hold them are read."""
    return spark.read.parquet(path).where((F.col("shard") >= slot // per_shard) & (F.col("slot") >= slot)).orderBy("slot")
