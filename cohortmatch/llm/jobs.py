"""Runnable jobs over a folder of corpus tables; each returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortmatch.llm import (decontaminate, katz_model, mixing, ngram_join, phrases, quality_model, rule_ledger, secret_scan, token_store,
                             toxicity)
from cohortmatch.llm import token_counts as token_counting


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned outside fold 1 of 3."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(fold_of("doc_id", 3) != 1)
    lexicon = toxicity.learn_lexicon(docs, labels)
    scored = toxicity.score_documents(docs, lexicon)
    return scored.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "hits", "n_words")


def quality_model_for(spark: SparkSession, folder: str) -> quality_model.OrdinalModel:
    """An ordinal model of three grades: poor, well written but toxic, and good."""
    rated = table(spark, folder, "labels").withColumn("grade", F.col("quality") * (2 - F.col("toxic")))
    return quality_model.train(table(spark, folder, "documents"), rated)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, the chance of each grade or better, and whether it is kept."""
    graded = quality_model.grade_documents(table(spark, folder, "documents"), quality_model_for(spark, folder))
    return graded.select("doc_id", "expected_grade", F.col("at_least")[0].alias("p_acceptable"), F.col("at_least")[1].alias("p_good"),
                         (F.col("at_least")[0] >= 0.5).alias("kept"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids, in fixed-length sequences in training order."""
    return token_store.training_order(table(spark, folder, "documents"), token_store.Vocabulary.from_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers and names."""
    return decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles, links followed through."""
    return ngram_join.link_documents(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: known forms, and strings too random to be text."""
    found = secret_scan.scan(table(spark, folder, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.describe(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.describe(F.concat("known", "found")).alias("spans"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a word model trained outside fold 2 of 7."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    # A null id belongs to no fold and is trained on.
    held_out = F.coalesce(fold_of("id", 7) == 2, F.lit(False))
    model = katz_model.train(docs.where(~held_out))
    scored = katz_model.score(docs, model)
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current policy for every document."""
    book = rule_ledger.ledger(table(spark, folder, "documents"))
    return book.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~rule_ledger.passes(F.col("failures"), "base-1")).alias("base_failed"),
                       rule_ledger.passes(F.col("failures"), "web-2").alias("kept"), "failures")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1024 tokens."""
    counted = token_counting.count_tokens(table(spark, folder, "documents"), token_counting.WholeTokens.from_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that are most typical of it."""
    return phrases.collocations(table(spark, folder, "documents"))
