"""Near-duplicate names: fuzzy lookup of unseen values, similar employer
pairs and clusters of spellings.

Candidate pairs come from lossless prefix filtering, never from all pairs.
Names of la and lb characters with a similarity of s or more match on
M >= s/2 x (la + lb) of them and leave u = la + lb - 2M out. Each character left
out parts at most one of the M - 1 matched neighbours, so the names share at
least M - 1 - u two-letter pieces. If a name with n pieces must share k of them,
one shared piece is among its n - k + 1 rarest, and only names that meet there
are scored exactly. Names too short for this bound are compared with each other
by single characters, of which they share M.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygrid.functions.similarity import similarity_at_least

DEFAULT_THRESHOLD = 0.85


def _length_ratio(threshold: float) -> float:
    return threshold / (2.0 - threshold)


def _shared_pieces(length: Column, width: int, threshold: float) -> Column:
    """Least number of pieces that a name shares with any similar one."""
    ratio = _length_ratio(threshold)
    least = length * ratio if width == 1 else length * ((1 + ratio) * (1.5 * threshold - 1)) - 1
    return F.greatest(F.ceil(least - 1e-9), F.lit(0))


def _prefix_tokens(tokens: DataFrame, token_freq: DataFrame, threshold: float) -> DataFrame:
    """(name, token) for the tokens in each name's filtering prefix."""
    length = F.length("name")
    pairs_needed = _shared_pieces(length, 2, threshold)
    prefix = F.when(F.col("width") == 2, length - pairs_needed).when(
        pairs_needed == 0, length - _shared_pieces(length, 1, threshold) + 1
    )
    order = Window.partitionBy("name", "width").orderBy("freq", "token")
    ranked = tokens.join(token_freq, "token").withColumn("_pos", F.row_number().over(order))
    return ranked.where(F.col("_pos") <= prefix).select("name", "token")


def _tokens(names: DataFrame) -> DataFrame:
    """Every piece of one and two characters of each name, with its width; the
    k-th occurrence of a piece is a token of its own."""
    found = None
    for width in (1, 2):
        pieces = F.transform(F.sequence(F.lit(1), F.length("name") - width + 1), lambda i: F.col("name").substr(i, F.lit(width)))
        cut = names.where(F.length("name") >= width).select("name", F.posexplode(pieces).alias("at", "piece"))
        nth = F.row_number().over(Window.partitionBy("name", "piece").orderBy("at"))
        tokens = cut.select("name", F.lit(width).alias("width"), F.concat_ws("\u0000", "piece", nth.cast("string")).alias("token"))
        found = tokens if found is None else found.unionByName(tokens)
    return found


def candidate_pairs(left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct (a, b) pairs, a from ``left.name`` and b from ``right.name``,
    that may reach the threshold; a superset of every qualifying pair."""
    l_tokens, r_tokens = (_tokens(side.select("name").distinct()) for side in (left, right))
    freq = l_tokens.unionByName(r_tokens).groupBy("token").agg(F.count(F.lit(1)).alias("freq"))
    lp = _prefix_tokens(l_tokens, freq, threshold).withColumnRenamed("name", "a")
    rp = _prefix_tokens(r_tokens, freq, threshold).withColumnRenamed("name", "b")
    r = _length_ratio(threshold)
    la, lb = F.length("a"), F.length("b")
    return (
        lp.join(rp, "token")
        .select("a", "b")
        .distinct()
        .filter((lb >= la * r - 1e-9) & (la >= lb * r - 1e-9))
    )


def similar_pairs(left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs (a, b) with ratio(a, b) >= threshold, a being the reference."""
    pairs = candidate_pairs(left, right, threshold)
    scored = pairs.withColumn("ratio", similarity_at_least(threshold)(F.col("a"), F.col("b")))
    return scored.filter(F.col("ratio") >= threshold - 1e-12)


def best_matches(unseen: DataFrame, known: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each unseen ``name``, the known ``name`` with the highest ratio
    (ties to the greater string), or none; columns value, match, ratio."""
    pairs = similar_pairs(known, unseen, threshold)
    best = pairs.groupBy(F.col("b").alias("value")).agg(
        F.max_by(F.struct("ratio", "a"), F.struct("ratio", "a")).alias("_best")
    )
    values = unseen.select(F.col("name").alias("value")).distinct()
    return values.join(best, "value", "left").select(
        "value", F.col("_best.a").alias("match"), F.col("_best.ratio").alias("ratio")
    )


def near_duplicate_names(names: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs a < b of distinct names with ratio(a, b) >= threshold."""
    pairs = similar_pairs(names, names, threshold)
    return pairs.filter(F.col("a") < F.col("b")).select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), "ratio"
    )
