"""Splitting texts into words, for whole Arrow batches at a time.

A word is a run of characters other than space and U+0009 to U+000D; A-Z
count as lower case.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEQUENCE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A hash value for each byte; capitals share that of their small letter,
    and the six separators have 0."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _WORD_BASE)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_BYTES = _byte_values()


@dataclass
class Words:
    """The words of several texts in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte positions inside ``data``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_start: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def split(texts: pa.Array) -> Words:
    """The words of every text; a null text has none."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    values = _BYTES[raw]
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = values != 0
    edge = np.diff(inside)
    # A text may end without a separator: cut words where texts meet.
    meets = at[1:-1]
    meets = np.unique(meets[(meets > 0) & (meets < len(raw))])
    meets = meets[(inside[meets] == 1) & (inside[meets + 1] == 1)]
    start = np.flatnonzero(edge == 1)
    end = np.flatnonzero(edge == -1)
    if len(meets):
        start = np.sort(np.concatenate([start, meets]))
        end = np.sort(np.concatenate([end, meets]))
    if len(start) == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64), raw, at)
    length = end - start
    place = np.arange(len(raw), dtype=np.int64)
    first = np.repeat(start, length)
    letters = np.flatnonzero(values) if len(first) != len(raw) else place
    terms = values[letters] * powers(_WORD_BASE, int(length.max()))[letters - first]
    hashes = mix(np.add.reduceat(terms, np.cumsum(length) - length))
    return Words(hashes, start, end, np.searchsorted(start, at), raw, at)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` consecutive words (over text borders too)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    scale = powers(_SEQUENCE_BASE, n)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out += hashes[i : len(hashes) - n + 1 + i] * scale[i]
    return mix(out)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about a megabyte of text and no text is
    cut; this bounds the memory of the array work that follows."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = np.diff(_offsets(batch.column(column)))
        group = np.cumsum(lengths) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def _offsets(texts: pa.Array) -> np.ndarray:
    texts = texts.cast(pa.large_string())
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
