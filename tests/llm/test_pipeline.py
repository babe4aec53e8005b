"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import corpus_pipeline

WORDS = [f"w{k}" for k in range(120)]


def test_each_text_stays_once_whatever_the_ids(spark):
    # Near copies, equal rows, one id with two texts (one of them a copy), null ids and texts without words.
    whole, other, third = " ".join(WORDS), " ".join(reversed(WORDS)), " ".join(WORDS[::2])
    rows = [(1, whole), (2, " ".join(WORDS[:98])), (3, other), (3, other), (4, third), (4, whole), (None, whole), (None, "only here"), (5, None), (5, "")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id int, __copy string").coalesce(1)
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.text or "") for r in left.collect()) == sorted([whole, other, third, "only here", "", ""])
