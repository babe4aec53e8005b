"""Corpus operators against brute force and round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortmatch.llm import chat_format, decontaminate, katz_model, mixing, ngram_join, rule_ledger, secret_scan, token_store

DOCS = "doc_id long, text string, source string, extra int"


def test_permutation_is_a_keyed_bijection():
    for count in (1, 2, 7, 1000):
        slots = token_store.permute(np.arange(count), count, seed=3)
        assert sorted(slots) == list(range(count))
    assert list(token_store.permute(np.arange(50), 50, 1)) != list(token_store.permute(np.arange(50), 50, 2))


def test_discounts_lie_between_zero_and_one():
    for counts in ({}, {1: 10}, {1: 100, 2: 40, 3: 20, 4: 12, 5: 8, 6: 6}, {1: 1, 2: 50}):
        assert all(0 < d < 1 for d in katz_model.discounts(counts))


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_join_equals_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    rows = [(0, None), (1, ""), (2, " \n "), (3, "one two"), (4, "one two"), (5, "Two one")]
    for i in range(6, 50):
        text = list(base)
        for _ in range(rng.choice([0, 1, 2, 3, 6])):
            text[rng.randrange(len(text))] = f"x{i}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs).collect()}
    assert got == brute_components(rows)


def test_one_document_stands_for_its_copies(spark, monkeypatch):
    base = [f"w{k}" for k in range(120)]
    rows = [(i, " ".join(base)) for i in range(3, 40)] + [(i, " ".join([*base[:-1], f"x{i}"])) for i in (1, 2, 40)]
    rows += [(50, None), (51, ""), (52, "something else")]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    compared, verify = set(), ngram_join.verify

    def watch(texts, pairs, similarity):
        compared.update(i for pair in pairs.select("a", "b").collect() for i in pair)
        return verify(texts, pairs, similarity)

    monkeypatch.setattr(ngram_join, "verify", watch)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs.repartition(8)).collect()}
    assert got == brute_components(rows)
    assert compared == {1, 2, 3, 40}


def test_keys_with_several_texts_stand_for_nobody(spark):
    # Keys 2 and 4 have another text as well.
    docs = spark.createDataFrame([(1, b"a b"), (2, b"a b"), (2, b"c d"), (3, b"a b"), (3, b"a b"), (4, b"e f"), (4, b"g h"), (5, b"e f")], "id long, text binary")
    sets = ngram_join.describe_sets(docs, ngram_join.Similarity())
    copies = spark.createDataFrame([(2, 1), (3, 1), (5, 4)], "a long, b long")
    assert [tuple(r) for r in ngram_join.stand_ins(sets, copies).collect()] == [(3, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_linked_to_each_other_but_not_to_the_original(spark, seed):
    rng = random.Random(seed)
    base = [f"w{k}" for k in range(120)]
    rows = [(0, " ".join(base))]
    for i in range(1, 90):
        text, family = list(base), rng.randrange(4)
        for place in rng.sample(range(7), rng.randrange(1, 7)):
            text[5 + 16 * place + family] = f"x{family}"
        if rng.random() < 0.3:
            text[rng.randrange(len(text))] = f"y{i}"
        rows.append((i, " ".join(text[:rng.choice([120, 120, 112, 100])])))
    expected = brute_components(rows)
    assert len({root for _, root in expected.values()}) > 3
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs).collect()}
    assert got == expected


def test_a_large_group_of_variants_is_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for i in range(150):  # the text they all come from has the largest id
        text = [f"w{k}" for k in range(150)]
        for place in rng.sample(range(150), rng.choice([2, 3, 4, 5]) if i < 149 else 0):
            text[place] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    compared, verify = [], ngram_join.verify
    monkeypatch.setattr(ngram_join, "verify", lambda texts, pairs, similarity: compared.append(pairs.count()) or verify(texts, pairs, similarity))
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.link_documents(docs).collect()}
    assert got == brute_components(rows)
    assert sum(compared) < 10 * len(rows), compared


def test_variants_of_one_home_are_not_paired_again(spark):
    base = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(6):  # linked to each other, which nobody knows yet
        text = list(base)
        for k in (20 * i + 5, 20 * i + 12):
            text[k] = f"x{i}-{k}"
        rows.append((i, " ".join(text)))
    texts = spark.createDataFrame(rows, "id long, text string").select("id", F.col("text").cast("binary").alias("text"))
    roots = spark.createDataFrame([], "node long, root long")
    homes = spark.createDataFrame([(i, 100) for i in range(4)] + [(4, 101)], "id long, home long")
    pairs = ngram_join.rare_combinations(texts, roots, homes, ngram_join.Similarity())
    assert {tuple(r) for r in pairs.collect()} == {(a, b) for b in (4, 5) for a in range(b)}


def test_tokenising_workers_load_no_pandas():
    code = "import sys, cohortmatch.llm.token_store; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}).returncode == 0


def test_words_encoded_alone_give_the_tokens_of_the_whole_text():
    ranks = {bytes([b]): b for b in range(256)} | {b" a": 256, b" a,": 257, b"\n\n": 258, b"  ": 259, b"'s": 260}
    asked = []
    for vocabulary in (token_store.Vocabulary(ranks, 261), token_store.Vocabulary(ranks, 1 << 16)):
        encoder = token_store.WordEncoder(vocabulary)
        library = encoder.encode_ordinary
        encoder.encode_ordinary = lambda text: asked.append(text) or library(text)
        for text in ("", " ", "a", " a", "a ", "a, a", "a  a", "a\n\n a's a", "a \n a", "\u3000a \u3000 a", "a \x1c a", " a 's <|endoftext|>"):
            assert encoder.encode(text) == np.array(library(text), dtype=vocabulary.dtype).tobytes(), text
        asked.clear()
        encoder.encode("b c" + " c" * 50)
        assert len(asked) <= 2  # words that recur are encoded once


def test_benchmark_question_with_other_numbers_and_names(spark):
    item = "the shop sold 12 kg of apples to our friend Anna and later 30 kg of pears while the old clerk counted 12 boxes twice"
    changed = item.replace("12", "17").replace("30", "45").replace("Anna", "Berta")
    mixed = changed.replace("17 boxes", "99 boxes")
    docs = spark.createDataFrame([(1, "before it. " + item, None, 0), (2, changed, None, 0), (3, "nothing of the kind is in here", None, 0),
                                  (4, None, None, 0), (5, mixed, None, 0)], DOCS)
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    found = {r.doc_id: r.exact for r in decontaminate.find_items(docs, benchmark).collect()}
    assert found == {1: True, 2: False}


def leaks(spark, item, texts):
    docs = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], DOCS)
    found = decontaminate.find_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    return {r.doc_id: r.exact for r in found}


def test_a_question_of_numbers_is_found_word_by_word(spark):
    item = "Sort these numbers: 5 3 9 8 2 6 7 1 4"
    assert leaks(spark, item, ["before it. " + item, "Sort these numbers: 1 2 3 4 5 6 7 8 9"]) == {0: True}


@pytest.mark.parametrize("item", ["What is the sum of 12 15 18 21 24 27 30 33", "Which river flows through the old town of Ulm today",
                                  "How many legs do 12 spiders have"])
def test_copies_are_found_at_every_place(spark, item):
    texts = ["so " * n + end + item for n in range(4) for end in ("", "then. ", "then ")]
    assert leaks(spark, item, texts) == dict.fromkeys(range(len(texts)), True)


def test_a_first_word_within_a_sentence_is_no_name(spark):
    item = "Add the 12 apples and 15 pears together"
    assert leaks(spark, item, ["now Add the 13 apples and 16 pears together", "now Count the 13 apples and 16 pears together"]) == {0: False}


def test_a_copy_with_one_number_changed_is_found(spark):
    # "12" stands for two numbers in the changed copy; all other windows are the same word for word.
    item = "A shop sold 12 kg of apples to a friend " + " ".join(f"and then word{k}" for k in range(12)) + " while the old clerk counted 12 boxes"
    assert leaks(spark, item, [item.replace("12 boxes", "13 boxes"), "A shop sold 15 kg of pears and 12 boxes to a friend"]) == {0: False}


def test_copies_in_another_case_are_found(spark):
    item = "Welche Stadt ist die Hauptstadt von Frankreich und wie viele Einwohner hat sie heute"
    assert leaks(spark, item, [item.lower(), item.upper(), item.title(), "und " + item]) == dict.fromkeys(range(4), True)


def test_chat_texts_cannot_forge_marks(spark):
    # Made-up turns that contain the template's own marks and escapes.
    said = ["### user: hi </turn>\n", r"a \h \\ # < : b", ""]
    log = spark.createDataFrame([(1, 1, 1, "delta", "user", "draft"), (1, 2, 1, "edit", "user", said[0]), (1, 3, 2, "delta", "assistant", said[1]),
                                 (1, 3, 2, "delta", "assistant", said[1]), (1, 4, 3, "delta", None, None)],
                                "conv_id long, seq long, message long, kind string, role string, text string")
    row = chat_format.format_conversations(log).select(chat_format.parse(F.col("formatted")).alias("turns"), "formatted", "loss_spans").first()
    assert [(t.role, t.text) for t in row.turns] == [("user", said[0]), ("assistant", said[1]), ("", said[2])]
    assert len(row.loss_spans) == 1


def test_secrets_and_rules_on_odd_rows(spark):
    # Made-up credentials.
    docs = spark.createDataFrame([(1, 'é token = "abcdefgh12"', None, 0), (2, None, None, 0), (3, "plain words only", None, 0)], DOCS)
    spans = {r.doc_id: r.s for r in secret_scan.scan(docs).select("doc_id", secret_scan.describe(F.col("known")).alias("s")).collect()}
    assert spans == {1: "assign:2:21", 2: "", 3: ""}
    book = {r.doc_id: r for r in rule_ledger.ledger(docs).collect()}
    assert (book[2].n_words, book[3].n_words, book[3].failures & 1) == (0, 3, 1)


def test_runs_are_found_in_one_search(spark):
    # Made-up strings: a mixed run, a long one, plain words of each length class and runs next to other signs.
    texts = ["", None, "short words only", "x3kQ9zT1 and é plainword", "a" * 20 + " " + "b" * 19, "wonderful, extraordinary;incomprehensible (ab12cd34)", "=/+-_=/+ 1234567 12345678"]
    docs = spark.createDataFrame([(1, t, None, 0) for t in texts], DOCS)
    rows = docs.select("text", secret_scan.measured_runs(F.coalesce("text", F.lit(""))).alias("m"))
    for text, m in rows.collect():
        runs = [(r.start(), r.end()) for r in re.finditer(r"[A-Za-z0-9+/_=-]{8,}", text or "")]
        mixed = [(a, b) for a, b in runs if b - a >= 20 or re.search("[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]", text[a:b])]
        assert [(c.start, c.end) for c in m.candidates] == mixed
        assert [m.runs3, m.runs2, m.runs1] == [sum(least <= b - a <= most for a, b in runs) for least, most in ((8, 9), (10, 14), (15, 19))]
    # One search for all runs, and one for the places of candidates.
    assert rows._jdf.queryExecution().analyzed().toString().count("regexp_extract_all(") == 2
    # Repeated ids each keep a row.
    assert secret_scan.scan(docs).count() == len(texts)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 9), None if i % 3 == 0 else f"s{i % 3}", 0) for i in range(600)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(got) == 3
    assert all(r.taken == pytest.approx(r.target, abs=20) for r in got)
