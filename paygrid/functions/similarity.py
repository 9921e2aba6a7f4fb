"""Ratcliff/Obershelp string similarity, as an Arrow-batched pandas UDF.

The score is 2M/T where T is the total length and M the characters matched
by taking the longest common block (earliest in the first string, then in
the second) and recursing on both sides. It is case-sensitive and not
symmetric; the first argument is the reference value.
"""

from __future__ import annotations

import difflib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ratio(first: str, second: str) -> float:
    """Similarity of two strings; the first is the reference value."""
    return difflib.SequenceMatcher(None, first, second, autojunk=False).ratio()


def shared_bound(first: pd.Series, second: pd.Series) -> np.ndarray:
    """Upper bound of each pair's ratio: the characters that both strings have, in
    any order. Letters are
    counted once a name, not once a pair."""
    place, names = pd.factorize(pd.concat([first, second], ignore_index=True))
    lengths = np.array([len(n) for n in names], np.int64)
    points = np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), np.uint32)
    order = np.argsort(points, kind="stable")
    owner = np.repeat(np.arange(len(names)), lengths)[order]
    a, b = place[:len(first)], place[len(first):]
    shared = np.zeros(len(first), np.int64)
    for same in np.split(owner, np.flatnonzero(np.diff(points[order])) + 1):
        count = np.bincount(same, minlength=len(names))
        shared += np.minimum(count[a], count[b])
    total = lengths[a] + lengths[b]
    return np.where(total > 0, 2.0 * shared / np.maximum(total, 1), 1.0)


def similarity_at_least(threshold: float):
    """A pandas UDF scoring pairs exactly when they can reach ``threshold``; others
    get an upper bound below it."""

    @F.pandas_udf(T.DoubleType())
    def score(first: pd.Series, second: pd.Series) -> pd.Series:
        known = np.flatnonzero(first.notna() & second.notna())
        out = np.full(len(first), np.nan)
        if len(known):
            out[known] = shared_bound(first.iloc[known], second.iloc[known])
            for i in np.flatnonzero(out >= threshold):
                out[i] = ratio(first.iloc[i], second.iloc[i])
        return pd.Series(out)

    return score


@F.pandas_udf(T.DoubleType())
def similarity(first: pd.Series, second: pd.Series) -> pd.Series:
    """Vectorised ``ratio`` over two string columns (null gives null)."""
    return pd.Series(
        [None if a is None or b is None else ratio(a, b) for a, b in zip(first, second)],
        dtype="float64",
    )
