"""Confidence intervals of classifier metrics by a bootstrap over units that hold several rows.

A unit (a patient) enters a resample as a whole.  How often follows from a hash
of the unit and the resample, with the Poisson distribution of mean 1 that
draws with replacement tend to.  So every row knows its weights without any
exchange.  Scores are reduced to at most ``BINS`` bins, one per distinct score
where there are no more than that; a bin's weights are summed where its rows
meet, and all metrics of all resamples follow from these sums.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 2_000
RESAMPLES = 2_000
ROWS_PER_GROUP = 500_000
METRICS = ["accuracy", "sensitivity", "specificity", "balanced_accuracy", "roc_auc"]
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def draws(units: np.ndarray, resamples: int) -> np.ndarray:
    """How often each unit, given by its hash, is drawn in each resample."""
    mixed = units.astype(np.uint64)[:, None] ^ (np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))[None, :]
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.searchsorted(POISSON, (mixed >> np.uint64(11)) / 2.0 ** 53)


def _weighed(resamples: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((2, resamples))
        for label in (0, 1):
            units = rows["unit"].to_numpy()[rows["label"].to_numpy() == label]
            for at in range(0, len(units), 2_000):
                sums[label] += draws(units[at:at + 2_000], resamples).sum(0)
        return pd.DataFrame({"bin": [key[0]], "neg": [sums[0]], "pos": [sums[1]]})

    return run


def resampled_metrics(neg: np.ndarray, pos: np.ndarray, positive: np.ndarray) -> dict[str, np.ndarray]:
    """Each metric in every resample, NaN where undefined.

    ``neg`` and ``pos`` hold the weights per bin, lowest scores first, and
    resample; ``positive`` marks the bins at or above the threshold.
    """
    with np.errstate(invalid="ignore", divide="ignore"):
        n_neg, n_pos = neg.sum(0), pos.sum(0)
        above = n_pos - np.cumsum(pos, axis=0)
        sensitivity, specificity = pos[positive].sum(0) / n_pos, neg[~positive].sum(0) / n_neg
        return {"accuracy": (pos[positive].sum(0) + neg[~positive].sum(0)) / (n_neg + n_pos), "sensitivity": sensitivity,
                "specificity": specificity, "balanced_accuracy": (sensitivity + specificity) / 2,
                "roc_auc": (neg * (above + pos / 2)).sum(0) / n_neg / n_pos}


def metric_intervals(scored: DataFrame, threshold: float, seed: int = 0, level: float = 0.95,
                     resamples: int = RESAMPLES) -> dict[str, tuple[float | None, float | None]]:
    """The interval of each metric over resamples of units; None where it is undefined in all.

    ``scored`` has ``label`` (0 or 1), ``score`` and ``unit``.
    """
    rows = scored.select("label", "score", F.xxhash64("unit", F.lit(seed)).alias("unit"))
    steps = [i / BINS for i in range(BINS + 1)]
    edges = rows.agg(F.percentile_approx("score", steps, 100 * BINS)).first()[0]
    if not edges:
        return dict.fromkeys(METRICS, (None, None))
    edges = np.unique([*edges, threshold])

    # A bin holds the scores from its edge up to the next one.
    @F.pandas_udf("int")
    def bin_of(score: pd.Series) -> pd.Series:
        return pd.Series(np.maximum(np.searchsorted(edges, score, side="right") - 1, 0))

    binned = rows.select("label", "unit", bin_of("score").alias("bin"))
    sizes = dict(binned.groupBy("bin").count().collect())
    parts = F.element_at(F.lit([1 + sizes.get(i, 0) // ROWS_PER_GROUP for i in range(len(edges))]), F.col("bin") + 1)
    weighed = (binned.withColumn("part", F.pmod(F.xxhash64("unit", F.lit("part")), parts)).groupBy("bin", "part")
               .applyInPandas(_weighed(resamples), "bin int, neg array<double>, pos array<double>"))
    neg, pos = np.zeros((2, len(edges), resamples))
    for row in weighed.toLocalIterator():
        neg[row.bin] += row.neg
        pos[row.bin] += row.pos
    out = {}
    for name, values in resampled_metrics(neg, pos, edges >= threshold).items():
        defined = values[~np.isnan(values)]
        tail = 50 * (1 - level)
        out[name] = tuple(map(float, np.percentile(defined, [tail, 100 - tail]))) if len(defined) else (None, None)
    return out
