"""Hashed word shingles of a text, computed with NumPy on its bytes."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ODD_A = np.uint64(0xBF58476D1CE4E5B9)
_ODD_B = np.uint64(0x94D049BB133111EB)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _ODD_A
    values = (values ^ (values >> np.uint64(27))) * _ODD_B
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    codes[_IS_SPACE] = 0
    return codes


_CODES = _byte_codes()


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order.

    Words are runs of anything but ASCII white space; A-Z and a-z are equal.
    """
    raw = np.frombuffer(text, np.uint8)
    inside = ~_IS_SPACE[raw]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & ~before)
    if not starts.size:
        return np.empty(0, np.uint64)
    raw = raw[starts[0]:]
    starts = starts - starts[0]
    offset = np.arange(raw.size) - np.repeat(starts, np.diff(starts, append=raw.size))
    powers = np.cumprod(np.full(int(offset.max()) + 1, _MULTIPLIER))
    return mix(np.add.reduceat(_CODES[raw] * powers[offset], starts))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words, but not none, has one shingle of all its words; a null text
    or one without words has none.
    """
    words = word_hashes((text or "").encode("utf-8", "replace"))
    width = min(size, words.size)
    if not width:
        return words
    joined = words[:words.size - width + 1]
    for k in range(1, width):
        joined = mix(joined * _MULTIPLIER + words[k:words.size - width + 1 + k])
    return np.unique(joined)
