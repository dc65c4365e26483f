"""64-bit hashes of words and of runs of words, for whole batches of texts at once.

Words are maximal runs of bytes other than the six ASCII white-space characters. A run's hash comes
from a prefix sum of weighted values, so every window costs the same whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The longest table of powers that is kept, for texts of some megabytes.
_KEPT_POWERS = 1 << 22
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse, ``length`` or more. Only the longest table of each base is kept."""
    if base in _tables and len(_tables[base][0]) >= length:
        return _tables[base]
    size, out = -(-length >> 16) << 16, []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(size, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    if size <= _KEPT_POWERS:
        _tables[base] = out[0], out[1]
    return out[0], out[1]


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Hash of ``values[s:e]`` for every start and end; equal runs get equal hashes anywhere."""
    power, inverse = _powers(int(base), len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: hashes in order, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # len(texts) + 1: the words of text i are first[i] to first[i + 1]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all windows of ``width`` words inside one text, and the windows' hashes."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self.hashes)) + width <= last)
        return at, self.runs(at, at + width)

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _runs(self.hashes, starts, ends, _WORD_BASE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array without nulls, and the offsets of its texts in them."""
    wide = texts.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1]
    data = wide.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z only."""
    raw, offsets = text_bytes(texts)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    word = np.concatenate([[False], ~space, [False]])
    begins = word[1:-1] & ~word[:-2]
    stops = word[1:-1] & ~word[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # texts lie back to back, so a word ends with its text
    begins[edges] = ~space[edges]
    before = edges[edges > 0] - 1
    stops[before] = ~space[before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = raw.astype(np.uint64)
    if lower:
        values[(raw >= 65) & (raw <= 90)] += np.uint64(32)
    hashes = _runs(mix(values + np.uint64(1)), starts, ends, _BYTE_BASE)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))
