"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first: accents and invisible characters, look-alike letters of
other alphabets, case, and digits or signs that stand for letters.  An Aho-Corasick automaton then finds all
lexicon entries in one pass over the whole text.  Entries inside an exception
phrase do not count.  The weights found are divided by the number of words, and
a logistic curve fitted on labelled documents turns that density into a score
between 0 and 1.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from cohortmatch.llm.storage import stored

# Cyrillic and Greek letters that look like Latin ones. Greek capitals have other shapes than their small letters.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁһқԛԝ", "abekmhopctyxijsdhkqw")),
    **dict(zip("АВЕКМНОРСТУХІЈЅԀҺҚԚԜ", "abekmhopctyxijsdhkqw")),
    **dict(zip("αεοριυκτνχ", "aeopiuktvx")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
}
# Digits and signs that stand for letters inside words.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
STEM_LENGTHS = range(3, 11)


class _Folding(dict):
    """Translation table: letters fold, marks and invisible characters vanish, everything else becomes a space."""

    def __missing__(self, code: int) -> str:
        plain = [c for c in unicodedata.normalize("NFKD", chr(code)) if unicodedata.category(c)[0] != "M" and unicodedata.category(c) != "Cf"]
        letters = [HOMOGLYPHS.get(c) or SUBSTITUTIONS.get(c) or c.lower() for c in plain]
        self[code] = "".join(c if c.isalpha() else " " for c in letters)
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Lower-case letters only, with one space before the first word."""
    return " " + (text or "").translate(_FOLDING)


@dataclass
class Lexicon:
    """Weighted word beginnings, phrases that excuse them, and the score's curve."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    curve: tuple[float, ...] = (-3.0, 2.0, 2.0)

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for phrase in self.exceptions:
            machine.add_word(" " + phrase, (len(phrase) + 1, None))
        for stem, weight in self.weights.items():
            if stem not in self.exceptions:
                machine.add_word(" " + stem, (len(stem) + 1, weight))
        machine.make_automaton()
        return machine


def evidence(machine: ahocorasick.Automaton, text: str | None) -> tuple[float, int, int]:
    """Summed weight, hits and words of one whole text.

    Of entries that begin at the same word only the longest counts.
    """
    folded = fold(text)
    found: dict[int, float | None] = {}
    excused: list[tuple[int, int]] = []
    if len(machine):
        for end, (length, weight) in machine.iter(folded):
            start = end - length + 1
            found[start] = weight
            if weight is None:
                excused.append((start, end))
    for start, end in excused:
        for other in [s for s in found if start <= s <= end] if len(found) > 1 else [start]:
            found[other] = None
    weights = [w for w in found.values() if w is not None]
    return sum(weights), len(weights), len(folded.split())


def _features(weight: float, hits: int, words: int) -> tuple[float, float]:
    """Density by words (with five words of slack, so that one hit in a short text is not certain) and hits."""
    return math.log1p(100 * weight / (words + 5)), math.log1p(hits)


def score(lexicon: Lexicon, weight: float, hits: int, words: int) -> float:
    a, b, c = lexicon.curve
    density, count = _features(weight, hits, words)
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * density + c * count))))


def score_documents(docs: DataFrame, lexicon: Lexicon, text: str = "text", keys: Iterable[str] = ("doc_id",)) -> DataFrame:
    """``keys`` of every row with score, weight, hits and words of its whole text.

    Null and empty texts score as a text without hits.  Repeated rows each keep
    a row; other columns are not read.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = lexicon.automaton()
        for batch in batches:
            rows = [evidence(machine, t) for t in batch.pop("__text")]
            weight, hits, words = zip(*rows) if rows else ((), (), ())
            yield batch.assign(score=[score(lexicon, *r) for r in rows], weight=weight, hits=hits, n_words=words)

    frame = docs.select(*[docs[k] for k in keys], docs[text].alias("__text"))
    schema = ", ".join([f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys]
                       + ["score double", "weight double", "hits long", "n_words long"])
    return frame.mapInPandas(run, schema)


def stem_statistics(labelled: DataFrame, text: str, toxic: str, flush_at: int = 200_000) -> DataFrame:
    """Per word beginning and half: documents with it and its summed density, by label.

    Each task adds documents up before it hands rows on.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, str], list[float]] = defaultdict(lambda: [0, 0, 0.0, 0.0])

        def rows() -> pd.DataFrame:
            out = pd.DataFrame([(h, s, *v) for (h, s), v in sums.items()], columns=["half", "stem", "n0", "n1", "d0", "d1"])
            sums.clear()
            return out.astype({"half": "int32", "n0": "int64", "n1": "int64", "d0": "float64", "d1": "float64"})

        for batch in batches:
            for text_, label, half in zip(batch["text"], batch["toxic"], batch["half"]):
                words = Counter(fold(text_).split())
                total = sum(words.values())
                stems: Counter[str] = Counter()
                for word, n in words.items():
                    for k in STEM_LENGTHS:
                        if len(word) < k:
                            break
                        stems[word[:k]] += n
                for stem, n in stems.items():
                    entry = sums[half, stem]
                    entry[label] += 1
                    entry[2 + label] += n / total
                if len(sums) > flush_at:
                    yield rows()
        yield rows()

    return (labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"), F.col("half").cast("int").alias("half"))
            .mapInPandas(run, "half int, stem string, n0 long, n1 long, d0 double, d1 double")
            .groupBy("stem").agg(*[F.sum(F.when(F.col("half") == h, F.col(c)).otherwise(0)).alias(f"{c}_{h}")
                                   for h in (0, 1) for c in ("n0", "n1", "d0", "d1")]))


def choose_entries(stats: pd.DataFrame, clean: int, toxic: int, min_toxic: int = 3) -> Lexicon:
    """Entries denser in toxic documents, without those that a shorter entry already covers.

    ``stats`` has a row per stem with n0, n1 (documents) and d0, d1 (densities).
    Longer forms of an entry that only clean documents use become exceptions.
    """
    rate1 = stats["d1"] / max(toxic, 1)
    rate0 = stats["d0"] / max(clean, 1)
    stats = stats.assign(weight=np.log((rate1 + 2e-5) / (rate0 + 2e-5)))
    # A stem must set toxic documents apart by more than chance, given how many stems are tried.
    expected = stats["n0"].add(stats["n1"]) * toxic / max(toxic + clean, 1)
    surprise = stats["n1"] * np.log((stats["n1"] + 1e-9) / expected.clip(lower=1e-9))
    good = stats[(stats["n1"] >= min_toxic) & (stats["weight"] > 1.5) & (surprise > 7)]
    weights: dict[str, float] = {}
    for stem, weight in sorted(zip(good["stem"], good["weight"]), key=lambda x: (len(x[0]), x[0])):
        covered = [weights[stem[:k]] for k in STEM_LENGTHS if stem[:k] in weights]
        if not covered or weight > max(covered) + 0.7:
            weights[stem] = float(weight)
    benign = stats[(stats["n1"] == 0) & (stats["n0"] >= 5)]["stem"]
    exceptions = {s for s in benign if any(s[:k] in weights for k in STEM_LENGTHS if k < len(s))}
    return Lexicon(weights, exceptions)


def fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [1e-2] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def learn_lexicon(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                  max_labelled: int = 20_000, exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn entries, weights, exceptions and the curve from labelled documents.

    At most ``max_labelled`` labelled documents are used, chosen by a hash of the
    key.  Entries of one half are tried on the other half to fit the curve, so
    that it reflects unseen documents.  Labels that are null are left out.
    Without both labels the lexicon is empty and every score is the prior.
    """
    order = F.xxhash64(F.col(key), F.lit(17))
    chosen = (labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(toxic).alias("__toxic"))
              .orderBy(order, key).limit(max_labelled))
    half: Column = F.pmod(F.xxhash64(F.col(key), F.lit(23)), F.lit(2))
    # The labelled rows are bounded by max_labelled, so they can go to every executor.
    sample = docs.select(key, text).join(F.broadcast(chosen), key).withColumn("half", half)
    sizes = {(r["half"], r["__toxic"]): r["count"] for r in chosen.groupBy(half.alias("half"), "__toxic").count().collect()}
    in_toxic, in_clean = F.col("n1_0") + F.col("n1_1"), F.col("n0_0") + F.col("n0_1")
    stats = stored(stem_statistics(sample, text, "__toxic").where((in_toxic >= 3) | (in_clean >= 5)), "word-beginnings")

    def of(table: pd.DataFrame, *halves: int) -> Lexicon:
        frame = pd.DataFrame({"stem": table["stem"], **{c: sum(table[f"{c}_{h}"] for h in halves) for c in ("n0", "n1", "d0", "d1")}})
        return choose_entries(frame, sum(sizes.get((h, 0), 0) for h in halves), sum(sizes.get((h, 1), 0) for h in halves))

    table = stats.where(in_toxic >= 3).toArrow().to_pandas()
    entries = sorted(set().union(*[of(table, *halves).weights for halves in ((0, 1), (0,), (1,))]))
    if entries:
        # Of the other beginnings only longer forms of an entry matter, as exceptions.
        shorter = F.transform(F.sequence(F.lit(STEM_LENGTHS[0]), F.length("stem") - 1), lambda k: F.substring("stem", F.lit(1), k))
        longer = (stats.where((in_toxic < 3) & (F.length("stem") > STEM_LENGTHS[0])).withColumn("entry", F.explode(shorter))
                  .join(F.broadcast(docs.sparkSession.createDataFrame([(e,) for e in entries], "entry string")), "entry", "left_semi")
                  .drop("entry").distinct())
        table = pd.concat([table, longer.toArrow().to_pandas()], ignore_index=True)

    lexicon = of(table, 0, 1)
    tried = []
    for h in (0, 1):
        part = sample.where(F.col("half") == h)
        tried.append(score_documents(part, of(table, 1 - h), text, ["__toxic"]).select("__toxic", "weight", "hits", "n_words").toPandas())
    seen = pd.concat(tried)
    if seen["__toxic"].nunique() == 2:
        x = np.array([_features(*r) for r in zip(seen["weight"], seen["hits"], seen["n_words"])])
        lexicon.curve = fit_curve(x, seen["__toxic"].to_numpy(dtype=float))
    elif len(seen):
        lexicon.curve = (-3.0 if seen["__toxic"].iloc[0] == 0 else 3.0, 0.0, 0.0)
    lexicon.exceptions |= {" ".join(fold(e).split()) for e in exceptions}
    return lexicon
