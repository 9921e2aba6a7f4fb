"""Score the quality of texts with a classifier that needs no bad examples.

It learns from trusted good texts and from unlabelled ones, a mix of good and
bad whose share of good texts (the class prior) is estimated. Training
minimises the non-negative unbiased risk: the cost of bad texts is what the
unlabelled texts cost as bad ones, less the part that good texts among them
account for, and never below zero.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygrid.llm.samples import bounded_sample

#: Most good texts, and most unlabelled ones, that a model is fitted on.
SAMPLE_ROWS = 10_000

_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def measure(text: str | None) -> list[float]:
    """Style measures of a whole text, all zero for a null or empty one."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * (len(_MARKS) + 9)
    n, size = len(words), len(text)
    distinct = len(set(words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    lines = text.count("\n") + 1
    shares = [
        counts[65:91].sum() / size,
        counts[48:58].sum() / size,
        repeats / n,
        # Fewer distinct words are normal in longer texts.
        np.log(distinct) / np.log(n + 1),
        lines / n,
    ]
    marks = np.sqrt([counts[ord(c)] / n for c in _MARKS])
    return [1.0, np.log(n), size / n / 10, (size / n / 10) ** 2, *np.sqrt(shares), *marks]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def measures(texts: pd.Series) -> pd.Series:
    """``measure`` for a column of texts."""
    return pd.Series([[float(x) for x in measure(text)] for text in texts])


class QualityModel:
    """A small neural network over standardised measures."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, layers: list[np.ndarray]) -> None:
        self.mean, self.scale, self.layers = mean, scale, layers

    def _inputs(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Positive for good texts."""
        first, bias, second, offset = self.layers
        return np.tanh(self._inputs(rows) @ first + bias) @ second + offset

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (bad) to 1 (good)."""
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -50, 50)))


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among the mixed ones, from both groups' scores.

    Below any score lie at most all bad texts and the same share of good ones
    in both groups, so the mixed group's surplus there bounds the share of bad
    texts from below; the largest surplus, less its sampling error, is taken.
    """
    cuts = np.quantile(mixed, np.linspace(0.005, 0.9, 180))
    below_good = np.searchsorted(np.sort(good), cuts, side="right") / len(good)
    below_mixed = np.searchsorted(np.sort(mixed), cuts, side="right") / len(mixed)
    error = np.sqrt(below_mixed * (1 - below_mixed) / len(mixed)) + np.sqrt(below_good * (1 - below_good) / len(good))
    bad = np.max((below_mixed - below_good - error) / np.maximum(1 - below_good, 1e-9))
    return float(np.clip(1 - bad, 0.05, 0.99))


def fit_risk(good: np.ndarray, mixed: np.ndarray, prior: float | None, rounds: int = 1500, hidden: int = 16) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss by gradient steps.

    Without a prior it separates good from mixed texts, which is enough to
    estimate the prior. The result depends only on the arguments.
    """
    rows = np.concatenate((good, mixed))
    random = np.random.default_rng(7)
    width = rows.shape[1]
    layers = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    model = QualityModel(rows.mean(0), rows.std(0) + 1e-6, layers)
    x = model._inputs(rows)
    is_good = np.arange(len(rows)) < len(good)
    speed, spread = [np.zeros_like(a) for a in layers], [np.zeros_like(a) for a in layers]
    for step in range(1, rounds + 1):
        inner = np.tanh(x @ layers[0] + layers[1])
        score = 1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -50, 50)))
        if prior is None:
            slope = np.where(is_good, (score - 1) / len(good), score / len(mixed))
        else:
            # The sigmoid loss of a text taken as bad is its score; taken as good, 1 - score.
            bad_risk = score[~is_good].mean() - prior * score[is_good].mean()
            change = score * (1 - score)
            if bad_risk >= 0:
                slope = change * np.where(is_good, -2 * prior / len(good), 1 / len(mixed))
            else:
                slope = change * np.where(is_good, prior / len(good), -1 / len(mixed))
        back = np.outer(slope, layers[2]) * (1 - inner**2)
        slopes = [x.T @ back, back.sum(0), inner.T @ slope, np.array([slope.sum()])]
        for layer, g, v, s in zip(layers, slopes, speed, spread):
            g = g + 1e-5 * layer
            v += 0.1 * (g - v)
            s += 0.001 * (g * g - s)
            layer -= 0.01 * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(good: np.ndarray, mixed: np.ndarray) -> tuple[QualityModel, float]:
    """A model of good texts and the estimated prior, from rows of measures."""
    half = fit_risk(good[::2], mixed[::2], None, rounds=400)
    prior = estimate_prior(half.score(good[1::2]), half.score(mixed[1::2]))
    return fit_risk(good, mixed, prior), prior


def train_quality(good: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SAMPLE_ROWS) -> QualityModel:
    """A model from trusted good texts and unlabelled ones.

    At most about ``limit`` rows of each are used, and only their measures
    reach the driver. Without any row on either side every text scores 0.5.
    """
    sides = []
    for rows in (good, mixed):
        sample = bounded_sample(rows.select(id_col, text_col), id_col, limit)
        measured = sample.select(measures(F.col(text_col)).alias("m"), F.xxhash64(id_col, text_col).alias("order")).collect()
        # In an order of their own, so that the fit doesn't depend on partitions.
        sides.append(np.array([r.m for r in sorted(measured, key=lambda r: r.order)]))
    if min(map(len, sides)) < 2:
        width = len(measure(None))
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    return fit_quality(*sides)[0]


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", output: str = "quality") -> DataFrame:
    """``docs`` with a score from 0 (bad) to 1 (good) in ``output``.

    Each row is scored on its text alone; null and empty texts get the score
    of a text whose measures are all zero. An existing column ``output`` is
    replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measure(text) for text in texts]).reshape(len(texts), -1)))

    return docs.withColumn(output, score(F.col(text_col)))
