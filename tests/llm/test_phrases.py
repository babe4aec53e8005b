"""Phrase mining against counts of every phrase."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from cohortmatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, least, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    counts[lang or "und"][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i:i + n]] = max(covered[p[i:i + n]], a)
        best = []
        for p, a in often.items():
            if 100 * covered[p] >= 50 * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def made_up(seed):
    rng = random.Random(seed)
    common = ["the", "of", "Zürich", "new", "york", "city", "x"] + [f"w{i}" for i in range(60)]
    rows = [(None, None, None, 0), (1, "", "en", 0), (2, " \n,. ", "en", 0), (2, "new york city " * 3000, "en", 1)]
    for i in range(3, 120):
        text = "".join(rng.choice(common[:rng.choice([7, 67])]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", " New York City "]) for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "de", None, "und"]), 1))
    return rows + [rows[-1]] * 5


@pytest.mark.parametrize("seed, longest, shards, top", [(1, 3, 2, 2000), (2, 3, 3, 25), (3, 4, 1, 40)])
def test_equals_brute_force(spark, seed, longest, shards, top):
    rows = made_up(seed)
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 10, longest, top, shards)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(rows, 10, longest, top)
    assert len(want) > 20 and sorted(map(tuple, got.collect())) == want


def test_small_bit_maps_change_no_result(spark, monkeypatch):
    # Nearly all bits are set, so nearly every phrase is counted.
    monkeypatch.setattr(phrases, "MOST_BITS", 64)
    monkeypatch.setattr(phrases, "GATHERED", 50)
    monkeypatch.setattr(phrases, "SPELLED", 5)
    monkeypatch.setattr("cohortmatch.llm.words.BLOCK_BYTES", 500)
    rows = made_up(5)
    assert sorted(map(tuple, phrases.collocations(spark.createDataFrame(rows, SCHEMA)).collect())) == brute_force(rows, 10, 3, 2000)


def test_no_phrase_is_frequent(spark):
    assert phrases.collocations(spark.createDataFrame([(1, "a b", "en", 0)], SCHEMA)).count() == 0
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
