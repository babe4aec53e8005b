"""The manifest against one built by hand, with rows changed after it was made."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from cohortmatch.llm.manifest import build_manifest, verify_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, up int"


def H(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    i, text, lang, source, n, _ = row
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)])


def climb(nodes):
    """The last node over a list of digests, and each one's siblings on the way."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place // 16 * 16
            siblings[k] += [n for j, n in enumerate(nodes[first:first + 16], first) if j != place]
            at[k] = place // 16
        nodes = [H(*nodes[j:j + 16]) for j in range(0, len(nodes), 16)]
    return (nodes[0] if nodes else None), siblings


def by_hand(rows):
    order = sorted(rows, key=lambda r: ((r[3] or "").encode() if r[3] is not None else b"", r[3] is not None, r[0] is not None, r[0] or 0, leaf(r)))
    order.sort(key=lambda r: (r[3] is not None, (r[3] or "").encode()))
    trees = [list(g) for _, g in groupby(order, key=lambda r: r[3])]
    tops = [climb([leaf(r) for r in t]) for t in trees]
    root, above = climb([t[0] for t in tops])
    return {(r[3], r[0], leaf(r)): (subroot, root, H(*own, *higher)) for t, (subroot, siblings), higher in zip(trees, tops, above) for r, own in zip(t, siblings)}


def documents(sizes):
    # Made-up rows; some are empty, and some columns are null.
    return [(1000 * s + i, None if i % 7 == 3 else "" if i % 7 == 4 else f"Text {i} of {name}", "en" if i % 3 else None, name, i, 1)
            for s, (name, size) in enumerate(sizes) for i in range(size)]


@pytest.mark.parametrize("sizes", [[("a", 1)], [("a", 17)], [("b", 300), (None, 1), ("", 2), ("é", 16), ("z", 33)], [(f"s{k:02}", 1 + k % 3) for k in range(20)]])
def test_proofs_equal_those_built_by_hand(spark, sizes):
    rows = documents(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    want = by_hand(rows)
    got = verify_rows(build_manifest(docs), changed).collect()
    assert len(got) == len(rows)
    source = {r[0]: r for r in rows}
    for r in got:
        row = source[r.doc_id]
        assert (r.subroot, r.root, r.proof_sha256) == want[row[3], row[0], r.leaf]
        touched = row[0] % 5 == 0 and row[1] not in (None, "")
        assert r.verified == (not touched) == (r.folded_root == r.root)


def test_repeated_missing_and_new_rows(spark):
    rows = [(1, "One", None, "a", 3, 0), (1, "One", None, "a", 3, 0), (1, "Two", None, "a", 3, 0), (None, "None", None, None, 4, 0), (2, "Gone", None, "a", 4, 0)]
    now = [r for r in rows if r[0] != 2] + [(9, "New", None, "b", 3, 0)]
    got = verify_rows(build_manifest(spark.createDataFrame(rows, SCHEMA)), spark.createDataFrame(now, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in got) == [(0, True), (1, True), (1, True), (1, True), (2, False)]


def test_no_rows_give_no_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    built = build_manifest(none)
    assert built.root is None and verify_rows(built, none).count() == 0
