"""Hashes of many spans of one byte string at once."""

from __future__ import annotations

import numpy as np

#: An odd number, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for all i below ``n``."""
    if len(_POWERS.get(base, ())) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base][:n]


class SpanHashes:
    """64-bit polynomial hashes of spans of ``data``; equal strings have equal hashes."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers(BASE, len(data)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * _powers(INVERSE, len(self._sums))[starts])

    def of_grams(self, size: int) -> np.ndarray:
        """Hashes of all strings of ``size`` bytes, in order."""
        sums = self._sums
        return mixed((sums[size:] - sums[:-size]) * _powers(INVERSE, len(sums) - size))


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with their bits spread."""
    values = values ^ (values >> np.uint64(29))
    values *= np.uint64(BASE)
    return values ^ (values >> np.uint64(32))


#: Letters and digits, A-Z in lower case; zero for bytes between words.
_LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b > 127) for b in range(256)], np.uint8)


def words(data: bytes) -> tuple[SpanHashes, np.ndarray, np.ndarray]:
    """Span hashes of the lower-cased text, and the start and end of every word.

    A word is a run of ASCII letters, digits and non-ASCII bytes.
    """
    text = _LETTERS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(text != 0, prepend=False, append=False))
    return SpanHashes(text), edges[::2], edges[1::2]
