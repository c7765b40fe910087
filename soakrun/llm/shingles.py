"""Hashed word shingles and MinHash signatures, computed over raw bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from soakrun.llm.batches import text_bytes

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(count: int, base: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, dtype=np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (ASCII letters in lower case, split at ASCII white
    space), and each text's bounds among them."""
    flat, bounds = text_bytes(texts)
    if not len(flat):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    gap = np.append(_SPACE[flat], True)
    opens = np.append(True, gap[:-1])
    opens[bounds] = True
    starts = np.flatnonzero(opens & ~gap)
    closes = opens | gap
    ends = np.flatnonzero(closes[1:] & ~gap[:-1]) + 1
    # Polynomial hashes of all words from one running sum: powers of an odd
    # base can be divided out modulo 2**64.
    room = 1 << int(len(flat)).bit_length()
    sums = np.append(np.uint64(0), np.cumsum((_LOWER[flat] + np.uint64(1)) * _powers(room, _BASE)[: len(flat)]))
    shift = _powers(room, pow(_BASE, -1, 1 << 64))
    return mix((sums[ends] - sums[starts]) * shift[starts]), np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words as sorted hashes. A text of
    fewer words is one shingle as a whole, one without words has none."""
    hashes, bounds = word_hashes(texts)
    factor, runs = np.uint64(0xD6E8FEB86659FD93), hashes.copy()
    for i in range(1, min(words, len(runs))):
        runs[: len(runs) - i] = runs[: len(runs) - i] * factor + hashes[i:]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        elif b > a:
            whole = np.array([b - a], dtype=np.uint64)
            for h in hashes[a:b]:
                whole = whole * factor + h
            out.append(mix(whole))
        else:
            out.append(hashes[:0])
    return out


def signature(shingles: np.ndarray, salts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each of many hash functions."""
    least = np.full(len(salts), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = (shingles[None, at : at + 4096] ^ salts[:, None]) * factors[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least
