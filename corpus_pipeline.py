"""Prepare a corpus for training: grade, remove copies and benchmark items, mix, tokenise.

``run`` applies the stages to the ``documents`` of a folder of tables.  Each
stage takes a session, the documents left so far and the folder, and returns the
documents that go on; the last returns token sequences in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortmatch.llm import decontaminate, jobs, mixing, ngram_join, quality_model, token_store
from cohortmatch.llm.storage import stored

#: Near copies share at least 80% of their five-word shingles.
NEAR_COPIES = ngram_join.Similarity(num=80, den=100, words=5)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are at least acceptable by the quality model."""
    return quality_model.keep_documents(docs, jobs.quality_model_for(spark, folder))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of every group of near copies, whatever the ids of its rows are."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    linked = ngram_join.link_documents(rows, NEAR_COPIES, key="__row")
    copies = stored(linked.where("__row <> component_id").select("__row"), "copies")
    return rows.join(copies, "__row", "left_anti").drop("__row")


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, jobs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    return mixing.repeat_documents(docs, mixing.mix(docs))


def to_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences in training order."""
    return token_store.training_order(docs, token_store.Vocabulary.from_file())


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix_sources),
    ("token output", to_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, each stored before the next reads it."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
