"""Token counts of whole texts, as a byte-level BPE vocabulary gives them.

Most words of a text are one token.  Which vocabulary strings encode alone as one
token is proved once, with the vocabulary's own library.  Texts are then cut as
the library cuts them; a piece that is such a string counts as one token, and only
the other pieces are merged, each of them once for as long as it is remembered.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

# How byte-level vocabularies of this kind cut a text into pieces, which are then merged one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are cut piece by piece instead of into a list.
LONG_TEXT = 1 << 22


class WholeTokens:
    """A vocabulary and the strings that it encodes alone as one token."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        cut = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
            raise ValueError("token counts need a byte-level vocabulary that leaves texts as they are")
        if any(token[flag] for token in settings["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        # A text is counted as it is, whatever lengths the file asks for.
        self.definition = json.dumps(settings | {"truncation": None, "padding": None})
        self.added = sorted((token["content"] for token in settings["added_tokens"]), key=len, reverse=True)
        library = Tokenizer.from_str(self.definition)
        ids = sorted(library.get_vocab(with_added_tokens=False).values())
        strings = library.decode_batch([[i] for i in ids], skip_special_tokens=False)
        encoded = library.encode_batch(strings, add_special_tokens=False)
        self.strings = frozenset(s for i, s, e in zip(ids, strings, encoded) if e.ids == [i] and s not in self.added)

    @classmethod
    def from_file(cls, path: str | None = None) -> WholeTokens:
        """Read a tokenizer's .json file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
            return cls(file.read())


class PieceCosts(dict):
    """How many tokens each piece takes: one for whole tokens, and what merging gives for others."""

    def __init__(self, vocabulary: WholeTokens, most: int = 200_000):
        super().__init__(dict.fromkeys(vocabulary.strings, 1))
        self.whole, self.most = vocabulary.strings, most
        self.library = Tokenizer.from_str(vocabulary.definition)
        self.pattern = regex.compile(PIECES)
        self.added = regex.compile("|".join(map(regex.escape, vocabulary.added))) if vocabulary.added else None
        self.agreed: set[str] = set()

    def __missing__(self, piece: str) -> int:
        cost = len(self.library.encode(piece, add_special_tokens=False).ids)
        if len(self) >= self.most + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        if len(piece) <= 64:
            self[piece] = cost
        return cost

    def cuts_alike(self, characters: Iterable[str]) -> bool:
        """Whether the library and the pattern take every character for the same kind.

        They may know different versions of Unicode.  The probe is cut in another
        way for letters, digits, white space and signs.
        """
        for c in characters:
            probe = f"a{c}1{c}!{c} "
            if [span for _, span in self.library.pre_tokenizer.pre_tokenize_str(probe)] != [m.span() for m in self.pattern.finditer(probe)]:
                return False
            self.agreed.add(c)
        return True

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if not self.cuts_alike(set(text) - self.agreed):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        total, parts = 0, [text]
        if self.added and self.added.search(text):
            parts = self.added.split(text)
            total = len(parts) - 1
        for part in parts:
            pieces = self.pattern.findall(part) if len(part) <= LONG_TEXT else (m[0] for m in self.pattern.finditer(part))
            total += sum(map(self.__getitem__, pieces))
        return total


def count_tokens(docs: DataFrame, vocabulary: WholeTokens, limit: int = 1024, text: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Null and empty texts have no bytes and no tokens.  Strings of added tokens
    inside a text are one token each.  Every row is counted on its own, so repeated
    rows and ids stay, and columns of these three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        costs = PieceCosts(shared.value)
        for texts in batches:
            yield pd.Series([costs.count(t) if t else 0 for t in texts], dtype="int64")

    counted = docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": tokens(text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
