"""Trained models on small made-up texts: exact normalisation, brute-force scores and held-out accuracy."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortmatch.llm import katz_model, quality_model, secret_scan, toxicity
from cohortmatch.llm.words import text_blocks

COMMON = "the of and to in is it was for on are with as his they at be this from have or by one had not but what all were when".split()


def word_keys(text):
    """Signed hashes of a text's words, as the model's tables hold them."""
    block = next(text_blocks(pa.array([text.encode()])))
    return [int(h) for h in block.word_hashes().view(np.int64)]


@pytest.fixture(scope="module", params=[4_000_000, 100], ids=["one cell", "many cells"])
def katz(spark, request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(katz_model, "CELL_TOKENS", request.param)
        yield fitted(spark)


def fitted(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(COMMON[:1 + rng.randrange(len(COMMON))]) for _ in range(rng.randrange(40))) for _ in range(80)] + [None, ""]
    model = katz_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    counts = {r.word: r["count"] for r in model.words.collect()}
    rest = {r.word: r.log_rest for r in model.words.collect()}

    def taken(count, factors):
        return count * factors[count - 1] if count <= len(factors) else count

    words = {w: math.log10(taken(n, model.word_factors)) - model.log_whole for w, n in counts.items()}
    pairs = {(r.context, r.word): math.log10(taken(r["count"], model.pair_factors) / (counts[r.context] + 0.5)) for r in model.pair_rows().collect()}
    return texts, model, counts, words, pairs, rest


def test_probabilities_after_every_context_add_up_to_one(katz):
    _, model, _, words, pairs, rest = katz
    for context, log_rest in rest.items():
        seen = {w: p for (c, w), p in pairs.items() if c == context}
        unseen = 10 ** model.log_unknown + sum(10 ** p for w, p in words.items() if w not in seen)
        assert sum(10 ** p for p in seen.values()) + 10 ** log_rest * unseen == pytest.approx(1)


def test_counts_equal_those_of_the_texts(katz):
    texts, model, counts, _, pairs, _ = katz
    expected = Counter(w for t in texts for w in (t or "").split())
    assert model.tokens == sum(expected.values()) + len(texts)
    assert {w: counts[word_keys(w)[0]] for w in expected} == dict(expected)
    end = int(katz_model.END)
    tokens = [[end, *word_keys(t or ""), end] for t in texts]
    assert set(pairs) == {pair for t in tokens for pair in zip(t, t[1:])}
    assert {r[:2]: r[2] for r in model.pair_rows().collect()} == Counter(pair for t in tokens for pair in zip(t, t[1:]))


def test_scores_equal_the_recursion_word_by_word(spark, katz):
    _, model, counts, words, pairs, rest = katz
    rows = [(1, "the of unheard and THE"), (2, None), (2, "of of"), (3, "it was"), (3, "it was"), (None, "to be"), (4, "never heard before")]
    got = katz_model.score(spark.createDataFrame(rows, "id long, text string"), model).collect()

    def expected(text):
        tokens = word_keys(text or "") + [int(katz_model.END)]
        score = base = 0.0
        for context, word in zip([int(katz_model.END)] + tokens, tokens):
            own = words.get(word, model.log_unknown)
            score += pairs.get((context, word), own + rest.get(context, 0.0))
            base += math.log10((counts.get(word, 0) + 1) / (model.tokens + model.types + 1))
        return len(tokens), sum(t in words for t in tokens), round(base, 6), round(score, 6)

    assert (sorted((str(r.id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got)
            == sorted((str(i), *expected(t)) for i, t in rows))


def test_an_untrained_language_model_scores_without_failing(spark):
    none = spark.createDataFrame([], "text string")
    row = katz_model.score(spark.createDataFrame([(1, "a b")], "id long, text string"), katz_model.train(none)).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_words_of_a_much_copied_text_leave_room_for_others(spark):
    texts = ["alpha beta gamma delta"] * 8 + ["one two three", "two three one"]
    model = katz_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert min(r.log_rest for r in model.words.collect()) > -3


def test_packing_word_pairs_takes_few_bytes_a_token(monkeypatch):
    # Made-up documents of invented words, packed as one block.
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 1000) % 50_000) for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(range(600)), "text": pa.array([t.encode() for t in texts])})
    monkeypatch.setattr(katz_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    packer = []
    frame = MagicMock()
    frame.select.return_value.mapInArrow.side_effect = lambda run, schema: packer.append(run)
    monkeypatch.setattr(katz_model, "F", MagicMock())
    katz_model._packed_pairs(frame, 5, documents=True)
    tracemalloc.start()
    try:
        rows = sum(1 for _ in packer[0](iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 26 and most < 75 * 601 * 1000


def labelled_texts(count, seed):
    """Made-up documents; those with label 1 hold invented insults, some written with digits or look-alike letters."""
    rng = random.Random(seed)
    insults = ["grubnok", "zlorfing", "grubn0k", "zlоrfing"]
    rows = []
    for i in range(count):
        words = [rng.choice(COMMON) for _ in range(rng.randrange(20, 60))]
        toxic = i % 4 == 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(insults)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_of_held_out_documents(spark):
    rows = labelled_texts(400, 1)
    docs = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", 0), (None, "the of", 0)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.where("doc_id < 250").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, lexicon).collect()}
    assert len(scores) == 403 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[250:])
    assert right >= 0.95 * len(rows[250:])
    assert scores[1000] < 0.7 and scores[1001] < 0.7


def test_exceptions_are_learned_beside_a_large_vocabulary(spark):
    # Made-up documents: an invented insult, a harmless longer word, and 9,000 invented words that toxic documents share.
    rng = random.Random(6)
    many = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(9000))
    rows = [(i, many, 1) for i in range(3)]
    rows += [(i, " ".join(rng.choices(COMMON, k=30) + ["grubnok"] * 4), 1) for i in range(3, 40)]
    rows += [(i, " ".join(rng.choices(COMMON, k=40) + ["grubnoklet"] * (i < 52)), 0) for i in range(40, 140)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.drop("toxic"), docs.drop("text"))
    machine = lexicon.automaton()
    assert toxicity.evidence(machine, "you grubnok")[1] == 1
    assert toxicity.evidence(machine, "a grubnoklet")[1] == 0


def test_an_exception_phrase_excuses_its_words():
    machine = toxicity.Lexicon({"grub": 2.0}, {"grub screw"}).automaton()
    assert toxicity.evidence(machine, "you GRUB")[:2] == (2.0, 1)
    assert toxicity.evidence(machine, "a grub screw")[:2] == (0, 0)


@pytest.mark.parametrize("written, read", [
    ("ВАНК", "bahk"), ("ванк", "bahk"), ("ΝΥΗ", "nyh"), ("ＧＲＵＢ", "grub"), ("gr\u0075\u0308b", "grub"), ("grüb", "grub"),
    ("g\u200br\u00adub", "grub"), ("gru\u00a0b", "gru b"), ("$4D", "sad")])
def test_disguised_letters_fold_to_plain_ones(written, read):
    assert toxicity.fold(written) == " " + read


def test_grades_of_held_out_documents_are_ordered(spark):
    rng = random.Random(2)
    makers = [lambda: "#$% " * 20 + "zz " * 20, lambda: "Click here NOW!!! " * 8 + rng.choice(COMMON), lambda: " ".join(rng.choices(COMMON, k=50)) + "."]
    rows = [(i, makers[i % 3](), i % 3) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, grade int")
    model = quality_model.train(docs.drop("grade"), docs.where("doc_id < 200"))
    assert (np.diff(model.thresholds) > 0).all()
    graded = {r.doc_id: r for r in quality_model.grade_documents(docs, model).collect()}
    assert all(r.at_least[0] >= r.at_least[1] for r in graded.values()) and len(graded) == 302
    assert sum(round(graded[i].expected_grade) == g for i, _, g in rows[200:]) >= 95


def test_short_random_strings_are_found_among_ordinary_words(spark):
    # Made-up keys of 16 to 19 characters, and words, dates and names of the same length.
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    ordinary = ["responsibilities", "Internationalisation", "UNCONSTITUTIONAL", "2024-05-12/report", "order_status_new", "customerOrderList", "see"]
    secrets = {i: "".join(rng.choices(letters, k=rng.randrange(16, 20))) for i in range(40)}
    rows = [(i, f"see {t} there") for i, t in secrets.items()] + [(i, " ".join(rng.choices(ordinary, k=9))) for i in range(40, 240)]
    found = {r.doc_id: [(s.start, s.end) for s in r.found] for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(found[i] for i in range(40, 240))
    hits = [i for i in secrets if found[i]]
    assert len(hits) >= 32 and all(found[i] == [(4, 4 + len(secrets[i]))] for i in hits)


def test_random_strings_are_found_among_ordinary_names(spark):
    # Made-up keys without any of the known forms around them, and names as they occur in code and links.
    rng = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    secrets = {i: "".join(rng.choices(letters, k=rng.choice([40, 44, 64]))) for i in range(10)}
    names = {i: "_".join(rng.choices(COMMON + ["Customer", "Order", "report2024", "value"], k=9)) for i in range(10, 200)}
    others = {200: "=" * 60, 201: "abcdefghijklmnopqrstuvwxyz0123456789", 202: None, 203: ""}
    rows = [(i, None if t is None else f"see {t} there") for i, t in (secrets | names | others).items()]
    found = {r.doc_id: [(s.start, s.end) for s in r.found] for r in secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, spans in found.items() if spans} == set(secrets)
    assert all(found[i] == [(4, 4 + len(t))] for i, t in secrets.items())


def test_a_random_string_beside_a_known_form_is_found(spark):
    # A made-up key joined to a made-up hexadecimal run.
    key = "".join(random.Random(8).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    docs = spark.createDataFrame([(0, f"see {'0123456789abcdef' * 2}_{key} there")], "doc_id long, text string")
    row = secret_scan.scan(docs).first()
    assert ([(s.start, s.end) for s in row.known], [(s.start, s.end) for s in row.found]) == ([(4, 36)], [(36, 77)])
