"""Words and 64-bit word hashes of whole texts, computed for many documents at once.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
with A-Z lowered.  Hashes are polynomial over randomly keyed bytes and then
mixed, so equal words have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values in which every bit affects every other."""
    x = values + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(256, dtype=np.uint64))[LOWER]
_BASE = 0xD1342543DE82EF95


class _Powers:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept, but not sent along."""

    def __init__(self, base: int):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def __reduce__(self):
        return _Powers, (self.base,)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            table = np.full(max(n, BLOCK_BYTES + 1), self.base, dtype=np.uint64)
            table[0] = 1
            self.table = np.multiply.accumulate(table)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 1 << 64))


@dataclass
class TextBlock:
    """Consecutive documents of one batch, as bytes and as words."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    @property
    def documents(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * _UP.upto(n), out=sums[1:])
        raw = (sums[self.ends] - sums[self.starts]) * _DOWN.upto(n)[self.starts]
        return mix(raw ^ (self.ends - self.starts).astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, gaps: np.ndarray = _SPACE, most: int = 1 << 20) -> Iterator[TextBlock]:
    """Split a column of texts into blocks of whole documents; null texts are empty.

    A block holds about ``block_bytes``, or one document where that is longer,
    and no more than ``most`` documents.  ``gaps`` marks the bytes that are no part of a word.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        stop = min(stop, row + most, len(column))
        own = offsets[row:stop + 1] - offsets[row]
        part = data[offsets[row]:offsets[stop]]
        yield _block(slice(row, stop), part, own, gaps)
        row = stop


def _block(rows: slice, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> TextBlock:
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~gaps[data]
    begins = solid[1:-1] & ~solid[:-2]
    finishes = solid[1:-1] & ~solid[2:]
    # Neighbouring documents have no gap between them: words end and begin at their edges.
    inner = offsets[1:-1]
    edges = inner[(inner > 0) & (inner < len(data))]
    begins[edges] = solid[1:-1][edges]
    finishes[edges - 1] = solid[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes) + 1
    return TextBlock(rows, data, offsets, starts, ends, np.searchsorted(starts, offsets))
