"""Token counts equal those of the vocabulary's own library."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortmatch.llm.token_counts import PieceCosts, WholeTokens, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return WholeTokens.from_file()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected(library, text):
    return len(library.encode(text or "", add_special_tokens=False).ids)


def test_whole_tokens_encode_as_one(vocabulary, library):
    assert len(vocabulary.strings) > 40_000
    assert all(expected(library, s) == 1 for s in random.Random(1).sample(sorted(vocabulary.strings), 500))


def test_random_texts_count_as_the_library_counts(vocabulary, library):
    # Made-up texts of characters that are hard to cut: signs, odd white space, digits of other
    # scripts, letters that are new in Unicode, and the string of a special token.
    rng = random.Random(4)
    pieces = ["a", "the", " the", "'s", "'", "’", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　", "7", "१२", "²", "é", "é", "ß", "中文", "😀",
              "՘", "꟝", "\U000107bb", "<|endoftext|>", "<|endof", "!", "?!", "_", "\x00", "don't", "DON'T", "xqzj"]
    costs = PieceCosts(vocabulary, most=20)
    for _ in range(1500):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert costs.count(text) == expected(library, text), repr(text)


def test_every_row_keeps_its_own_count(spark, vocabulary, library):
    long = "Wörter und words, 123 times. " * 200_000
    rows = [(1, "Hello world", 5), (1, "Hello world", 5), (None, None, 1), (3, "", 2), (4, long, 3), (5, "x " * 1024, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, vocabulary).collect())
    want = sorted((i or 0, len((t or "").encode()), expected(library, t), expected(library, t) > 1024) for i, t, _ in rows)
    assert got == want
    assert count_tokens(docs.where(F.lit(False)), vocabulary).count() == 0


def test_vocabularies_that_change_texts_are_refused(library):
    settings = json.loads(library.to_str())
    settings["normalizer"] = {"type": "Lowercase"}
    with pytest.raises(ValueError):
        WholeTokens(json.dumps(settings))
