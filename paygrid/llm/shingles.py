"""Word-shingle sets of texts, as numpy arrays of 64-bit hashes.

Words are runs of characters other than space and \\t-\\r, after lower-casing
A-Z. Two sets are compared by their hashes: with 64 bits, two different
shingles of a pair of texts practically never meet.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_KEPT = 1 << 16
_UP, _DOWN = _powers(_BASE, _KEPT), _powers(_INVERSE, _KEPT)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of the whole text, in order."""
    # On UTF-8 bytes, lower() touches A-Z only and split() cuts at exactly
    # the six ASCII white-space characters.
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(joined, dtype=np.uint8)
    size = len(data) + 1
    up, down = (_UP, _DOWN) if size <= _KEPT else (_powers(_BASE, size), _powers(_INVERSE, size))
    sums = np.empty(size, dtype=np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words has its whole word sequence as the only shingle;
    a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total = total * _STEP + words[k : k + count]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
