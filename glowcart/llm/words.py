"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once.

A word is a maximal run of bytes other than space and tab to carriage return.  Hashes of
spans (the bytes of a word, or a run of words) come from running sums of a polynomial, so
each costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_is_space = np.zeros(256, dtype=bool)
_is_space[list(SPACES)] = True
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_byte_value = mix(np.arange(1, 257, dtype=np.uint64))
_folded_value = _byte_value.copy()
_folded_value[65:91] = _byte_value[97:123]


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


class SpanHash:
    """Hashes of spans of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers_of(BASE, len(values)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers_of(INVERSE, len(self.sums))[starts])


@dataclass
class Words:
    """``hashes`` of all words; text ``i`` holds words ``first[i]`` to ``first[i + 1]``.

    Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, fold_case: bool = False, between: np.ndarray = _is_space) -> Words:
    """All words of the texts, null counting as empty; ``fold_case`` hashes A-Z as a-z.

    ``between`` marks the bytes that separate words, white space by default.
    """
    data, offsets = text_bytes(texts)
    word = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(between[data], out=word[1:-1])
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    values = _folded_value if fold_case else _byte_value
    hashes = np.zeros(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK, side="right")))
        low = starts[at]
        hashes[at:to] = SpanHash(values[data[low:ends[to - 1]]])(starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(hashes, np.searchsorted(starts, offsets), data, starts, ends)


def slabs(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that work arrays stay small."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        sizes = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1])
        total = np.cumsum(sizes)
        at = 0
        while at < len(total):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
