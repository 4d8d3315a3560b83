"""Hashes of stretches of text, and of word shingles."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\x0b\x0c")] = True
#: A random 64-bit number for each byte value, and the odd base of the word hash.
_BYTE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


_TABLES: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers; tables for usual lengths are kept."""
    table = _TABLES.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 1 << 17), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if count <= 1 << 20:
            _TABLES[base] = table
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; equal ones stay equal, different ones stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Hashes of any stretch of a byte string, or of an array of hashed words, from one pass over it."""

    def __init__(self, data: bytes | np.ndarray):
        units = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        values = _BYTE[units] if units.dtype == np.uint8 else units
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.total[1:])
        self.shift = _powers(_INVERSE, len(values) + 1)

    def of_length(self, length: int) -> np.ndarray:
        """The hash of each stretch of that length, in order of its start."""
        return mix((self.total[length:] - self.total[:-length]) * self.shift[: len(self.total) - length])

    def between(self, starts: np.ndarray, ends: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        """The hash of each stretch from a start to an end (exclusive), its length and the salt."""
        plain = (self.total[ends] - self.total[starts]) * self.shift[starts]
        return mix(mix(plain + (ends - starts).astype(np.uint64)) + np.asarray(salt, np.uint64))


def word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, a run without ASCII white space."""
    edges = np.flatnonzero(np.diff(_SPACE[np.frombuffer(data + b" ", np.uint8)], prepend=True))
    return edges[0::2], edges[1::2]


def word_hashes(text: str | bytes) -> np.ndarray:
    """A 64-bit number for each word; the case of A to Z does not matter."""
    data = (text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text).lower()
    return RollingHash(data).between(*word_edges(data))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, hashed and in order; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        total = total * np.uint64(_BASE) + words[place : len(words) - size + 1 + place]
    return np.unique(mix(total + np.uint64(size)))
