"""Document quality from preference pairs: a Bradley-Terry model over style features.

Every labelled good document is preferred to every labelled bad one.  The
probability that document a beats document b is the logistic function of the
difference of their scores, and a score is linear in how the text is written:
punctuation, capitals, digits, word lengths and repetition, never its words,
language or source.  The threshold between keeping and rejecting is the
quantile of the training scores at the share of bad documents.

Texts that are NULL or empty have all features zero and get the score of such
a text.  Without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.quantiles import exact_quantile_values
from pixaudit.llm import logistic
from pixaudit.llm.frames import stored, text_batches
from pixaudit.operators.pixel_fit import sums

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
THRESHOLD = 0.3  # the score that the quantile threshold is mapped to


def style_features(text: str) -> np.ndarray:
    """Shares of punctuation, character classes and repeated words, and mean word length."""
    raw = np.frombuffer(text.encode(), np.uint8)
    if not len(raw):
        return np.zeros(len(PUNCTUATION) + 10)
    counts = np.bincount(raw, minlength=256)
    words = text.split()
    n = max(1, len(words))
    classes = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[10], counts[9], counts[32],
               counts[128:].sum()]
    repeats = sum(map(operator.eq, words, words[1:])) / n
    return np.concatenate([
        np.sqrt(counts[list(PUNCTUATION)] / len(raw)), np.sqrt(np.array(classes) / len(raw)),
        [np.sqrt(repeats), len(set(words)) / n, np.log1p(len(raw) / n)]])


@dataclass(frozen=True)
class QualityModel:
    """Standardised linear score; ``threshold`` is the raw score between bad and good."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` lies at the quantile threshold."""
        if not len(self.weights):
            return np.full(len(features), 0.5)
        raw = ((features - self.mean) / self.scale) @ self.weights
        return logistic.sigmoid(raw - self.threshold + np.log(THRESHOLD / (1 - THRESHOLD)))


CELLS = 16  # steps that a score of 1 is divided into where pairs are compared
STEPS = 30
L2 = 1e-3


def _matrix(features: pd.Series) -> np.ndarray:
    """Stored features, one row per document."""
    return np.frombuffer(b"".join(map(bytes, features)), np.float64).reshape(len(features), -1)


def fit_pairs(documents: DataFrame) -> QualityModel:
    """Learn from every pair of a good and a bad document among ``documents`` (``good``, ``features``).

    The loss of a pair depends on its two scores alone.  Each step of Newton's
    method therefore sums the documents of a score, rounded to a sixteenth, and
    compares these few sums instead of the pairs.
    """
    def moments(frame: pd.DataFrame) -> dict[int, np.ndarray]:
        x, good = _matrix(frame["features"]), frame["good"].to_numpy(bool)
        return {0: np.concatenate([[good.sum(), (~good).sum()], x.sum(0), (x ** 2).sum(0)])}

    found = sums(documents, moments).get(0, np.zeros(2))
    n_good, n_bad = found[:2]
    if not n_good or not n_bad:
        return QualityModel(np.zeros(0), np.ones(0), np.zeros(0), 0.0)
    mean, square = np.split(found[2:] / (n_good + n_bad), 2)
    variance = square - mean ** 2
    scale = np.sqrt(np.where(variance > 1e-12 * square, variance, 1))
    width, pairs = len(mean), n_good * n_bad
    names = ["n", *(f"x{k}" for k in range(width))]
    schema = "good boolean, cell long, " + ", ".join(f"{c} double" for c in names)

    def cells(z: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.rint(z @ weights * CELLS).astype(np.int64)

    def by_score(weights: np.ndarray) -> pd.DataFrame:
        """Number and sum of the standardised documents of each class and cell of the score."""
        def part(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = pd.DataFrame()
            for frame in frames:
                z = (_matrix(frame["features"]) - mean) / scale
                rows = pd.DataFrame(np.hstack([np.ones((len(z), 1)), z]), columns=names)
                rows.insert(0, "good", frame["good"].to_numpy(bool))
                rows.insert(1, "cell", cells(z, weights))
                total = pd.concat([total, rows]).groupby(["good", "cell"], as_index=False).sum()
            if len(total):
                yield total

        summed = documents.mapInPandas(part, schema).groupBy("good", "cell").agg(*[F.sum(c).alias(c) for c in names])
        return summed.toPandas().sort_values(["good", "cell"])

    weights = np.zeros(width)
    for _ in range(STEPS):
        table = by_score(weights)
        good, bad = table[table["good"]], table[~table["good"]]
        n_g, x_g, n_b, x_b = good["n"].to_numpy(), good[names[1:]].to_numpy(), bad["n"].to_numpy(), bad[names[1:]].to_numpy()
        lost = logistic.sigmoid((bad["cell"].to_numpy() - good["cell"].to_numpy()[:, None]) / CELLS)
        bend = lost * (1 - lost)
        slope = ((lost.T @ n_g) @ x_b - (lost @ n_b) @ x_g) / pairs + L2 * weights
        of_cell = [pd.Series(n_g @ bend, bad["cell"]), pd.Series(bend @ n_b, good["cell"])]

        def curvature(frame: pd.DataFrame, weights: np.ndarray = weights, of_cell: list[pd.Series] = of_cell) -> dict[int, np.ndarray]:
            z, good = (_matrix(frame["features"]) - mean) / scale, frame["good"].to_numpy(bool)
            at = cells(z, weights)
            share = np.where(good, of_cell[1].reindex(at, fill_value=0), of_cell[0].reindex(at, fill_value=0))
            return {0: ((z * share[:, None]).T @ z).ravel()}

        between = x_g.T @ bend @ x_b
        curve = (sums(documents, curvature)[0].reshape(width, width) - between - between.T) / pairs + L2 * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-2:
            break

    @F.pandas_udf("double")
    def raw_score(features: pd.Series) -> pd.Series:
        return pd.Series(((_matrix(features) - mean) / scale) @ weights if len(features) else [], dtype=float)

    scores = stored(documents.select(raw_score("features").alias("score")), "quality_scores")
    threshold = exact_quantile_values(scores, "score", [float((n_bad - 0.5) / (n_good + n_bad - 1))])[0]
    return QualityModel(mean, scale, weights, threshold)


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Fit on all labelled documents.

    Labels other than 0 and 1 and labels of unknown documents are left out.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg((F.max(label_col) == 1).alias("good"))

    @F.pandas_udf("binary")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: style_features(t).tobytes())

    # Features are made where the texts lie, so that no text is shuffled.
    rows = text_batches(documents).select(id_col, features(F.coalesce(text_col, F.lit(""))).alias("features"))
    return fit_pairs(stored(rows.join(labelled, id_col).select("good", "features"), "quality_features"))


def score(model: QualityModel, text: Column) -> Column:
    """Quality of ``text`` from 0 to 1; texts below ``THRESHOLD`` are to be rejected."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack([style_features(t) for t in texts])) if len(texts) else [], dtype=float)

    return scored(F.coalesce(text, F.lit("")))
