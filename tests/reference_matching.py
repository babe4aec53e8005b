"""Sequential definitions used as test oracles (small inputs only)."""

from __future__ import annotations


def squared(a, b):
    total = 0.0
    for x, y in zip(a, b):
        d = float(x) - float(y)
        total = total + d * d
    return total


def greedy(treated, pool):
    """Treated in ascending id take the unused pool row with the smallest
    (squared distance, feature vector, id).  Inputs: lists of (id, features)."""
    used = set()
    pairs = []
    for tid, tf in sorted(treated):
        best = None
        for cid, cf in pool:
            if cid in used:
                continue
            key = (squared(tf, cf), tuple(float(v) for v in cf), cid)
            if best is None or key < best:
                best = key
        if best is None:
            raise ValueError("pool too small")
        used.add(best[2])
        pairs.append((tid, best[2]))
    return pairs


def nearest(treated, pool, k):
    out = []
    for tid, tf in treated:
        ranked = sorted(pool, key=lambda p: (squared(tf, p[1]), tuple(float(v) for v in p[1]), p[0]))
        for rank, (cid, cf) in enumerate(ranked[:k], start=1):
            out.append((tid, rank, cid, squared(tf, cf) ** 0.5))
    return out
