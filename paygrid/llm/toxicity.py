"""Score the toxicity of texts by how well toxic language compresses them.

Two zstandard dictionaries are built from labelled texts: one of ordinary
words, and one that also holds the words that mark toxic texts. A window of a
text that is toxic compresses shorter with the second. The differences of all
windows of a text are summed up in a few measures, whose threshold is
calibrated on labelled texts: each half of them is measured with dictionaries
of the other half.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.samples import bounded_sample
from paygrid.session import store

#: Most labelled rows that the dictionaries and the calibration are fitted on.
SAMPLE_ROWS = 20_000
WINDOW_WORDS = 12
ORDINARY_WORDS = 3000
TOXIC_WORDS = 2000
#: A word marks toxic texts if this many and this share of them hold it, and so many times the share of other texts.
TOXIC_TEXTS = 5
TOXIC_SHARE = 0.012
TOXIC_LIFT = 30


def _entry(words: list[str]) -> bytes:
    return b"".join(b" " + word.encode("utf-8", "surrogatepass") + b" " for word in words)


class ToxicityModel:
    """Both dictionaries and the calibration of their differences."""

    def __init__(self, ordinary: list[str], toxic: list[str]) -> None:
        # The most frequent words come last: near matches are the cheapest.
        self.dictionaries = [_entry(ordinary[::-1]), _entry(ordinary[::-1]) + _entry(toxic[::-1])]
        self.mean, self.scale, self.weights = np.zeros(6), np.ones(6), np.zeros(7)

    def measurer(self) -> Callable[[str | None], list[float]]:
        """A function from a whole text to its measures."""
        plain, toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(data or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters.from_level(
                    12, dict_size=len(data), source_size=64, min_match=3, write_content_size=False, write_dict_id=False
                ),
            )
            for data in self.dictionaries
        )

        def measure(text: str | None) -> list[float]:
            words = (text or "").lower().encode("utf-8", "surrogatepass").split()
            gains = []
            for i in range(0, len(words), WINDOW_WORDS):
                window = b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" "
                gains.append(len(plain.compress(window)) - len(toxic.compress(window)))
            count = max(1, len(gains))
            top = sorted(gains, reverse=True)[:3] + [0] * 3
            above = sum(g - 5 for g in gains if g > 5)
            return [*map(float, top[:3]), float(np.log(count)), sum(gains) / count, above / count**0.5]

        return measure

    def calibrate(self, rows: np.ndarray, toxic: np.ndarray) -> None:
        """Fit a logistic curve over the measures by Newton's method."""
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-9
        inputs = self._inputs(rows)
        for _ in range(40):
            chance = self.score(rows)
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(7)
            self.weights = self.weights - np.linalg.solve(bend, inputs.T @ (chance - toxic) + 0.1 * self.weights)

    def _inputs(self, rows: np.ndarray) -> np.ndarray:
        return np.c_[(rows - self.mean) / self.scale, np.ones(len(rows))]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (ordinary) to 1 (toxic)."""
        return 1 / (1 + np.exp(-np.clip(self._inputs(rows) @ self.weights, -50, 50)))


def train_toxicity(
    labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text", limit: int = SAMPLE_ROWS
) -> ToxicityModel:
    """A model from labelled texts (label 1: toxic, 0: not, null: ignored).

    At most about ``limit`` rows are used, and copies of a text count once.
    Words are counted by Spark; the driver gets the bounded dictionaries and
    the measures of the sample. Without rows of both kinds in both halves
    every text scores 0.5.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).where(
        "label IN (0, 1) AND text IS NOT NULL"
    )
    half = F.pmod(F.xxhash64(F.lit("half"), "text"), F.lit(2)).cast("int")
    sample = store(bounded_sample(rows, "id", limit).dropDuplicates(["text", "label"]).withColumn("half", half), "labelled-sample")
    kinds = [(h, y) for h in (0, 1) for y in (0, 1)]
    texts = {(r.half, r.label): r["count"] for r in sample.groupBy("half", "label").count().collect()}
    counts = store(
        sample.select("half", "label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[ \t-\r]+"))).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(*(F.count_if((F.col("half") == h) & (F.col("label") == y)).alias(f"n{h}{y}") for h, y in kinds)),
        "word-counts",
    )

    def build(halves: tuple[int, ...]) -> ToxicityModel:
        toxic, plain = (sum(F.col(f"n{h}{y}") for h in halves) for y in (1, 0))
        n_toxic, n_plain = (sum(texts.get((h, y), 0) for h in halves) for y in (1, 0))
        marks = (toxic >= max(TOXIC_TEXTS, TOXIC_SHARE * n_toxic)) & (toxic * (n_plain + 1) > TOXIC_LIFT * (plain + 0.5) * (n_toxic + 1))
        marking = counts.where(marks).orderBy(toxic.desc(), "word").limit(TOXIC_WORDS)
        ordinary = counts.where(~marks & (plain > 0) & (F.length("word") > 3)).orderBy(plain.desc(), "word").limit(ORDINARY_WORDS)
        return ToxicityModel([r.word for r in ordinary.collect()], [r.word for r in marking.collect()])

    model, others = build((0, 1)), [build((1,)), build((0,))]

    @F.pandas_udf("array<double>")
    def measures(texts: pd.Series, halves: pd.Series) -> pd.Series:
        measure = [other.measurer() for other in others]
        return pd.Series([measure[h](text) for text, h in zip(texts, halves)])

    measured = sample.select("label", measures("text", "half").alias("m"), F.xxhash64("id", "text").alias("order")).collect()
    measured.sort(key=lambda r: r.order)
    if min(texts.get(kind, 0) for kind in kinds):
        model.calibrate(np.array([r.m for r in measured]), np.array([r.label for r in measured]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 (ordinary) to 1 (toxic) in ``output``.

    Each row is scored on its whole text; null and empty texts have no windows
    and score as the calibration has it for a text without differences. An
    existing column ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        measure = shared.value.measurer()
        return pd.Series(shared.value.score(np.array([measure(text) for text in texts]).reshape(-1, 6)))

    return docs.withColumn(output, score(F.col(text_col)))
