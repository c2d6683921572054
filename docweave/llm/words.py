"""Hashes of all words of a text at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import xxhash

#: Longer words are hashed through their XXH128 digest.
LONG_WORD = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(17).integers(1, 1 << 64, (2, 256), np.uint64)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number up to ``2 ** bits``, and their inverses (all modulo 2**64)."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    powers = np.full((2, (1 << bits) + 1), 1, np.uint64)
    powers[0, 1:], powers[1, 1:] = _BASE, inverse
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


def word_hashes(joined: bytes, kinds: int = 1) -> np.ndarray:
    """``kinds`` (1 or 2) independent 64-bit hashes of each word of ``joined``, one row a kind.

    The words are joined by single spaces.  A hash is the sum of its bytes'
    values times rising powers, so one running sum over all bytes serves
    every word.
    """
    if not joined:
        return np.zeros((kinds, 0), np.uint64)
    data = np.frombuffer(joined + b" ", np.uint8)
    spaces = np.flatnonzero(data == 32)
    if len(data) > LONG_WORD and np.diff(spaces, prepend=-1).max() > LONG_WORD + 1:
        words = joined.split(b" ")
        return word_hashes(b" ".join(w if len(w) <= LONG_WORD else b"\0" + xxhash.xxh128_digest(w).hex().encode() for w in words), kinds)
    found = []
    for first, ends in _runs(spaces):
        part = data[first: first + ends[-1] + 1]
        powers, inverses = _powers(18)
        starts = np.concatenate([[0], ends[:-1] + 1])
        own = []
        for values in _VALUES[:kinds]:
            sums = np.cumsum(values[part] * powers[:len(part)], dtype=np.uint64)[ends]
            sums[1:] -= sums[:-1].copy()
            own.append(sums * inverses[starts])
        found.append(np.stack(own))
    return found[0] if len(found) == 1 else np.concatenate(found, axis=1)


def _runs(spaces: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first byte of each run of whole words of up to 2**18 bytes, and the places of the spaces in it."""
    first = done = 0
    while done < len(spaces):
        last = int(np.searchsorted(spaces, first + (1 << 18), "left"))
        yield first, spaces[done:last] - first
        first, done = int(spaces[last - 1]) + 1, last
