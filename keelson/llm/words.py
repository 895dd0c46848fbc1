"""Vectorised word hashing of UTF-8 text, shared by the operators that look words up.

A word is a run of ASCII letters, digits and non-ASCII bytes; ASCII upper case is folded.
"""

from __future__ import annotations

import numpy as np

_FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _grow(table: np.ndarray, factor: int, size: int) -> np.ndarray:
    """Powers 0 .. size-1 of ``factor`` modulo 2**64."""
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(pow(factor, len(table), 1 << 64))])
    return table


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hash, byte position) of every word of ``text``, in order.

    A word's hash is a polynomial in its bytes. It is read off one running sum over the
    text and divided by the power at the word's start, so no loop over words is needed.
    """
    global _powers, _inverses
    clean = np.frombuffer(text.translate(_FOLDED), np.uint8)
    edges = np.flatnonzero(np.diff(clean != 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    _powers = _grow(_powers, _BASE, len(clean))
    _inverses = _grow(_inverses, _INVERSE, len(clean))
    sums = np.zeros(len(clean) + 1, np.uint64)
    np.cumsum(clean * _powers[:len(clean)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _inverses[starts]), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    values = (values ^ (values >> np.uint64(33))) * _MIX
    return values ^ (values >> np.uint64(29))


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words (none for shorter texts)."""
    size = len(words) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    total = words[:size].copy()
    for k in range(1, n):
        total = mixed(total * np.uint64(3) + words[k:k + size])
    return total
