"""64-bit hashes of any span of a sequence, from one pass of sums."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    if len(_powers[base]) < n:
        rest = np.full(max(n, 1 << 16), base, np.uint64)
        rest[0] = 1
        _powers[base] = np.multiply.accumulate(rest)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads what differs over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Spans:
    """Hashes of spans of ``values`` (bytes, or hashes of words); equal spans have equal hashes."""

    def __init__(self, values: np.ndarray):
        own = _BYTES[values] if values.dtype == np.uint8 else values
        self._sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(own * _power(_BASE, len(own)), out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * _power(_INVERSE, len(self._sums))[starts])

    def windows(self, size: int) -> np.ndarray:
        """Of every span of ``size`` values, by start."""
        n = max(0, len(self._sums) - size)
        return mixed((self._sums[len(self._sums) - n:] - self._sums[:n]) * _power(_INVERSE, n))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 bytes; words lie between ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    return Spans(data).hashes(*word_bounds(data))
