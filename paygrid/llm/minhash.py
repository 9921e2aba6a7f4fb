"""One-permutation MinHash signatures with optimal densification."""

from __future__ import annotations

import numpy as np

from paygrid.llm.shingles import mix

BANDS = 32
ROWS_PER_BAND = 4


def _probes(bins: int, attempts: int = 64) -> np.ndarray:
    """For each bin, the bins to borrow from, in the same order for every text."""
    cells = np.arange(1, bins * attempts + 1, dtype=np.uint64).reshape(attempts, bins)
    return (mix(cells * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bins)).astype(np.int64)


_PROBES = {BANDS * ROWS_PER_BAND: _probes(BANDS * ROWS_PER_BAND)}


def signature(shingles: np.ndarray, bins: int = BANDS * ROWS_PER_BAND) -> np.ndarray:
    """Smallest hash per bin from one pass over a non-empty, sorted shingle set.

    The high bits of a hash choose its bin. An empty bin borrows from the
    first filled bin of its own random probe order, so that bins of two texts
    still agree with a probability equal to the texts' similarity.
    """
    where = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    filled, first = np.unique(where, return_index=True)
    values = np.zeros(bins, dtype=np.uint64)
    values[filled] = shingles[first]
    if len(filled) < bins:
        full = np.zeros(bins, dtype=bool)
        full[filled] = True
        probes = _PROBES.get(bins)
        probes = _probes(bins) if probes is None else probes
        hits = full[probes]
        source = probes[hits.argmax(axis=0), np.arange(bins)]
        # With one filled bin of many, 64 probes can all miss: all such bins
        # then take the first filled bin.
        source = np.where(hits.any(axis=0), source, filled[0])
        values = np.where(full, values, values[source])
    return values


def band_keys(values: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band; texts that share a key are candidates."""
    rows = values.reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys
