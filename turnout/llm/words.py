"""Vectorised hashes of words and word shingles over the bytes of many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. Hashes have 64 bits and are the
same in every process.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from turnout.llm.batches import text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random value for each byte; words are polynomials of these values.
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_WORD_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` positions at least."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 21)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, rows, lengths)``: every word's hash, the row it stands in and its length in bytes."""
    data, offsets = text_bytes(texts)
    inside = ~_IS_SPACE[data]
    starts_word = inside.copy()
    starts_word[1:] &= ~inside[:-1]
    ends_word = inside.copy()
    ends_word[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts_word[edges] = inside[edges]
    ends_word[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts_word), np.flatnonzero(ends_word) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(offsets, starts, side="right") - 1, ends - starts


def shingle_sets(texts: pa.Array, width: int = 3) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    words, rows, _ = word_hashes(texts)
    counts = np.bincount(rows, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    factors = np.resize(_WORD_FACTORS, width) + np.arange(width, dtype=np.uint64) * np.uint64(2)
    n = max(0, len(words) - width + 1)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        sums += words[k:k + n] * factors[k]
    sums = mix(sums)
    sets = []
    for first, count in zip(firsts.tolist(), counts.tolist(), strict=True):
        if count >= width:
            found = np.sort(sums[first:first + count - width + 1])
            keep = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif count:
            few = words[first:first + count] * factors[:count]
            sets.append(mix(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(count)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
