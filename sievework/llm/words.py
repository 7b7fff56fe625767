"""Words of whole batches of texts as NumPy arrays.

A batch's texts lie behind each other in one byte array, so words, lines and
windows of words are found and hashed for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is taken alone.
CHUNK_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _random.integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; equal numbers stay equal, others differ."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(2 * n, _BASE))])
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes of each span; spans rise and do not overlap."""
    lengths = ends - starts
    filled = lengths > 0
    out = np.zeros(len(starts), np.uint64)
    if filled.any():
        s, n = starts[filled], lengths[filled]
        first = np.cumsum(n) - n
        within = np.arange(n.sum()) - np.repeat(first, n)
        codes = _BYTE_CODE[data[within + np.repeat(s, n)]] * _power(int(n.max()) + 1)[within]
        out[filled] = mix(np.add.reduceat(codes, first) + n.astype(np.uint64))
    return out


class Texts:
    """Some texts behind each other: ``data`` (bytes), ``offsets``, and per word ``starts`` and ``ends``.

    ``first[i]`` to ``first[i + 1]`` are the words of text i. A null text is empty.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        self.column = column
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
        self.offsets = at - at[0]
        self.data = LOWER[raw] if lower else raw

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged belong to each text."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.offsets])

    @cached_property
    def inside(self) -> np.ndarray:
        return ~SPACE[self.data]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        border = np.zeros(len(self.data) + 1, bool)
        border[self.offsets] = True
        before = np.concatenate([[False], self.inside[:-1]]) if len(self.data) else self.inside
        after = np.concatenate([self.inside[1:], [False]]) if len(self.data) else self.inside
        starts = np.flatnonzero(self.inside & (~before | border[:-1]))
        ends = np.flatnonzero(self.inside & (~after | border[1:])) + 1
        return starts, ends

    @cached_property
    def first(self) -> np.ndarray:
        return np.searchsorted(self.spans[0], self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, *self.spans)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows of ``size`` words, and the index of each one's first word."""
        h = self.hashes
        n = len(h) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        text = np.repeat(np.arange(len(self)), np.diff(self.first))
        at = np.flatnonzero(text[:n] == text[size - 1 :])
        out = np.zeros(len(at), np.uint64)
        for k in range(size):
            out = mix(out * _BASE + h[at + k])
        return out, at


def chunks(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column with about CHUNK_BYTES bytes each, and where they begin."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - 1) // CHUNK_BYTES if len(sizes) else sizes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield int(a), column.slice(int(a), int(b - a))
