"""Weighted L2 logistic regressions on image pixels, several at once.

A pass over the images gives every model's loss and slope, summed per task, so
the pixels stay the bytes they are and only sums as long as an image travel.
All models take their steps (L-BFGS) from the same passes.  The first guess and
the scale of the steps come from a bounded sample, which decides how fast the
fits converge, not where to.

Scaling is part of the penalty instead of the pixels: with values x from 0 to 1
the standardised coefficients are the raw ones times the pixel's deviation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SAMPLE = 10_000
PASSES = 200
CLOSE = 1e-7  # root mean square change of the log odds at which a fit is done
MEMORY = 12  # steps that the next one is derived from
BATCH = 2_000  # images that a task turns into numbers at once


def pixel_matrix(raw: pd.Series) -> np.ndarray:
    """uint8 images of one size as a matrix, one row each."""
    return np.frombuffer(b"".join(map(bytes, raw)), np.uint8).reshape(len(raw), -1)


def sums(rows: DataFrame, part: Callable[[pd.DataFrame], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """The sum over all batches of ``rows`` of the vectors that ``part`` gives per key."""
    def mapped(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                for key, vector in part(frame.iloc[at:at + BATCH]).items():
                    total[key] = total[key] + vector if key in total else vector
        if total:  # a partition may be empty
            yield pd.DataFrame({"key": list(total), "sums": [v.tolist() for v in total.values()]})

    def added(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        parts = np.array([*frame["sums"]])
        return pd.DataFrame({"key": [key[0]], "sums": [np.sort(parts, axis=0).sum(axis=0)]})  # the same in whatever order they come

    schema = "key int, sums array<double>"
    return {r.key: np.array(r.sums) for r in rows.mapInPandas(mapped, schema).groupBy("key").applyInPandas(added, schema).collect()}


def group_moments(images: DataFrame) -> dict[int, np.ndarray]:
    """Per ``site``: negatives, positives, and each pixel's sum and sum of squares; whole numbers, so exact."""
    def part(frame: pd.DataFrame) -> dict[int, np.ndarray]:
        x, y, site = pixel_matrix(frame["raw"]).astype(float), frame["label"].to_numpy(), frame["site"].to_numpy()
        return {int(s): np.concatenate([[(y[site == s] == 0).sum(), (y[site == s] == 1).sum()], x[site == s].sum(0), (x[site == s] ** 2).sum(0)])
                for s in np.unique(site)}

    return sums(images.select("site", "label", "raw"), part)


def mean_and_variance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pixel's mean and population variance, as values from 0 to 1, from rows of :func:`group_moments`."""
    n, width = np.maximum(moments[..., :2].sum(-1), 1)[..., None], (moments.shape[-1] - 2) // 2
    mean = moments[..., 2:2 + width] / n
    return mean / 255.0, np.maximum(moments[..., 2 + width:] / n - mean ** 2, 0) / 255.0 ** 2


def _loss_and_slope(coefficients: np.ndarray, weights: np.ndarray, left_out: np.ndarray):
    """Sums of weighted loss and slope per model, each without its left-out site."""
    def part(frame: pd.DataFrame) -> dict[int, np.ndarray]:
        x, y = pixel_matrix(frame["raw"]) / 255.0, frame["label"].to_numpy()
        w = weights[:, y].T * (frame["site"].to_numpy()[:, None] != left_out)
        odds = x @ coefficients[:, :-1].T + coefficients[:, -1]
        off = w * (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - y[:, None])
        loss = (w * (np.logaddexp(0, odds) - y[:, None] * odds)).sum(0)
        return dict(enumerate(np.hstack([loss[:, None], off.T @ x, off.sum(0)[:, None]])))

    return part


def _sample_fit(x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients fitted to a sample by Newton's method, and the curvature there."""
    w, found = weights[y] / max(weights[y].sum(), 1e-300), np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -500, 500)))
        curvature = (x * (w * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + np.diag(penalty + 1e-12)
        step = np.linalg.solve(curvature, x.T @ (w * (p - y)) + penalty * found)
        found = found - step
        if step @ curvature @ step < CLOSE ** 2:
            break
    return found, curvature


def _direction(slope: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]], inverse: np.ndarray) -> np.ndarray:
    """The L-BFGS step for ``slope`` after (change, change of slope) pairs, from the sample's inverse curvature."""
    q, kept = slope.copy(), []
    for s, y in reversed(steps):
        a = s @ q / (s @ y)
        q -= a * y
        kept.append(a)
    r = inverse @ q
    for (s, y), a in zip(steps, reversed(kept)):
        r += s * (a - y @ r / (s @ y))
    return -r


def fit_models(train: DataFrame, models: list[tuple[int, float]], moments: np.ndarray) -> np.ndarray:
    """Coefficients on values from 0 to 1, intercept last, of each (left-out site or -1, C) in ``models``.

    ``train`` has ``site`` (from 0), ``label`` (0 or 1) and ``raw``; ``moments``
    has its :func:`group_moments` by site.  Class weights and scaling are those
    of each model's own images.  Models that lack a class get NaN.
    """
    left_out, c = np.array([m[0] for m in models]), np.array([m[1] for m in models])
    kept = np.array([moments.sum(0) - (moments[s] if s >= 0 else 0) for s in left_out])
    counts, variance = kept[:, :2], mean_and_variance(kept)[1]
    n = np.maximum(counts.sum(1), 1)
    penalty = np.hstack([np.where(variance > 0, variance, 1.0), np.zeros((len(kept), 1))]) / (c * n)[:, None]
    usable = (counts > 0).all(1)
    weights = np.where(usable[:, None], n[:, None] / (2 * np.maximum(counts, 1)), 0)
    best = np.full(penalty.shape, np.nan)
    if not usable.any():
        return best

    train = train.select("site", "label", "raw")
    share = SAMPLE / moments[:, :2].sum()
    sample = (train if share >= 1 else train.sample(share, seed=7)).toPandas()
    x, y = np.hstack([pixel_matrix(sample["raw"]) / 255.0, np.ones((len(sample), 1))]), sample["label"].to_numpy()
    inverse = {}
    for m in np.flatnonzero(usable)[::-1]:
        if c[m] not in inverse:
            start, curvature = _sample_fit(x, y, weights[m], penalty[m])
            inverse[c[m]] = start, np.linalg.inv(curvature)
        best[m] = inverse[c[m]][0]

    loss, slope, step = np.full(len(best), np.inf), np.zeros_like(best), np.ones(len(best))
    current, direction, steps = best.copy(), np.zeros_like(best), [[] for _ in models]
    active = np.flatnonzero(usable)
    for _ in range(PASSES):
        found = sums(train, _loss_and_slope(current[active], weights[active], left_out[active]))
        done = []
        for i, m in enumerate(active):
            here = found[i] / n[m]
            here_loss, here_slope = here[0] + (penalty[m] * current[m] ** 2).sum() / 2, here[1:] + penalty[m] * current[m]
            if here_loss <= loss[m] + 1e-13:
                moved, turned = current[m] - best[m], here_slope - slope[m]
                if np.isfinite(loss[m]) and moved @ turned > 0:
                    steps[m] = [*steps[m], (moved, turned)][-MEMORY:]
                best[m], loss[m], slope[m], step[m] = current[m], here_loss, here_slope, 1
                direction[m] = _direction(here_slope, steps[m], inverse[c[m]][1])
            else:
                step[m] /= 4
            if -(direction[m] @ slope[m]) * step[m] ** 2 < CLOSE ** 2:
                done.append(m)
            current[m] = best[m] + step[m] * direction[m]
        active = np.setdiff1d(active, done)
        if not len(active):
            break
    return best
