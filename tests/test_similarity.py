"""Name similarity: the quick bound and the exact ratio of pairs that reach it."""

import difflib

import pandas as pd
from pyspark.sql import functions as F

from paygrid.functions.similarity import shared_bound, similarity_at_least

# Names made up for the test.
NAMES = ["", "Aster Soft", "Aster  Soft", "tfoS retsA", "Zoë Labs 🚀", "Zoe Labs", "Labs", "aaaa", "aa", "Aster Software"]


def test_bound_counts_shared_characters():
    pairs = [(a, b) for a in NAMES for b in NAMES]
    want = [difflib.SequenceMatcher(None, a, b, autojunk=False).quick_ratio() for a, b in pairs]
    first, second = (pd.Series(side) for side in zip(*pairs))
    assert shared_bound(first, second).tolist() == want


def test_pairs_at_the_threshold_get_their_exact_ratio(spark):
    pairs = [(a, b) for a in [*NAMES, None] for b in [*NAMES, None]]
    found = spark.createDataFrame(pairs, "a string, b string").withColumn("r", similarity_at_least(0.8)(F.col("a"), F.col("b")))
    for r in found.collect():
        if r.a is None or r.b is None:
            assert r.r is None
        else:
            exact = difflib.SequenceMatcher(None, r.a, r.b, autojunk=False).ratio()
            assert r.r == exact if exact >= 0.8 else r.r < 0.8
