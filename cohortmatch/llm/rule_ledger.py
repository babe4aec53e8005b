"""Text quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps what was measured
and one bit per failed rule.  A policy is a named version of the set of rules
that count, so a changed policy is applied to the ledger, not to the texts, and
an ablation needs only the number of documents per bit pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cohortmatch.llm.columns import let, windows, words

REPEAT_WINDOW = 8

# Rule names in bit order, each with the condition on the measurements under which a text fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "n_symbols > 0.3 * n_words",
    "repeated_lines": "n_lines >= 4 and n_dup_lines > 0.5 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 30 * n_words",
    "capitals": "n_capitals > 0.5 * word_chars",
    "few_distinct_words": "n_words >= 50 and n_distinct_words < 0.1 * sqrt(n_words) * 5",
}

# Each policy is a version: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_passages"),
    "web-1": ("few_words", "repeated_passages", "symbols", "repeated_lines", "word_length", "capitals"),
    "web-2": tuple(RULES),
}


def mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs more than once."""

    def covered(places: Column) -> Column:
        # Each window adds the words that the one before it does not cover.
        added = F.transform(places, lambda p, i: F.when(i == 0, REPEAT_WINDOW).otherwise(F.least(F.lit(REPEAT_WINDOW), p - places[i - 1])))
        return F.aggregate(added, F.lit(0), lambda total, x: total + x)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: ((i > 0) & (F.get(ordered, i - 1)["hash"] == w["hash"]))
                         | F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False)))
        return let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), repeated))


def measure(text: Column) -> Column:
    """All measurements of a whole text as one struct; a null text measures as an empty one."""

    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(words(text), lambda ws: let(lines, lambda ls: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            let(windows(ws, REPEAT_WINDOW), _repeated_words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.size(F.array_distinct(ws)).cast("long").alias("n_distinct_words"))))

    return let(F.coalesce(text, F.lit("")), of)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key of every row with its measurements and ``failures``, the bits of the failed rules.

    Repeated rows and null keys each keep a row; other columns are not read.
    """
    measured = docs.select(docs[key].alias("__key"), measure(docs[text]).alias("__m")).select("__key", "__m.*")
    bits = [F.when(F.expr(condition), 1 << bit).otherwise(0) for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long")).withColumnRenamed("__key", key)


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept by a policy."""
    return failures.bitwiseAND(F.lit(mask(policy))) == 0


def ablation(book: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, that fail only it, and that all other rules keep.

    The documents are first counted per bit pattern, of which there are few.
    """
    patterns = book.groupBy("failures").agg(F.count(F.lit(1)).alias("documents"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in POLICIES[policy]])
    own = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    spread = patterns.select("documents", own.alias("own"), F.inline(rules))
    return spread.groupBy("rule").agg(
        F.sum(F.when(F.col("own").bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)).alias("fail"),
        F.sum(F.when(F.col("own") == F.col("bit"), F.col("documents")).otherwise(0)).alias("fail_only_this"),
        F.sum(F.when(F.col("own").bitwiseAND(F.bitwise_not("bit")) == 0, F.col("documents")).otherwise(0)).alias("kept_without_it"))
