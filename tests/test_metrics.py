"""Classifier metrics on scored rows built by the test."""

import itertools

import numpy as np
import pytest

from pixaudit.operators import metrics


def scored(spark, rows):
    return spark.createDataFrame([("s", i, y, float(p)) for i, (y, p) in enumerate(rows)],
                                 "split string, id long, label long, score double")


def pair_auc(rows):
    pos = [p for y, p in rows if y == 1]
    neg = [p for y, p in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_auc_equals_pair_counting_with_ties(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [(int(y), round(float(p), 1)) for y, p in zip(rng.integers(0, 2, 120), rng.random(120))]
    got = metrics.roc_auc(scored(spark, rows)).first()
    assert got["auc"] == pytest.approx(pair_auc(rows), abs=1e-12)


def test_confusion_figures_of_published_counts(spark):
    rows = [(0, 0.1)] * 176 + [(0, 0.9)] * 58 + [(1, 0.1)] * 14 + [(1, 0.9)] * 376
    m = metrics.evaluate_predictions(scored(spark, rows), 0.5).first()
    assert (m["tn"], m["fp"], m["fn"], m["tp"], m["n"]) == (176, 58, 14, 376, 624)
    assert round(m["accuracy"], 4) == 0.8846
    assert round(m["sensitivity"], 4) == 0.9641
    assert round(m["specificity"], 4) == 0.7521
    assert round(m["balanced_accuracy"], 4) == 0.8581


def test_always_positive_baseline(spark):
    rows = [(0, 1.0)] * 234 + [(1, 1.0)] * 390
    m = metrics.evaluate_predictions(scored(spark, rows), 0.5).first()
    assert round(m["accuracy"], 4) == 0.625 and m["specificity"] == 0.0 and m["roc_auc"] == 0.5


def test_score_equal_to_threshold_is_positive(spark):
    m = metrics.confusion_counts(scored(spark, [(1, 0.5), (0, 0.5)]), 0.5).first()
    assert m["tp"] == 1 and m["fp"] == 1


def test_missing_class_gives_null_ratios(spark):
    m = metrics.evaluate_predictions(scored(spark, [(1, 0.7), (1, 0.2)]), 0.5).first()
    assert m["specificity"] is None and m["roc_auc"] is None and m["balanced_accuracy"] is None


def test_roc_curve_drops_collinear_points_and_starts_at_infinity(spark):
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5)]
    pts = metrics.roc_curve(scored(spark, rows)).orderBy("point").collect()
    assert pts[0]["threshold"] == float("inf") and pts[0]["fpr"] == 0 and pts[0]["tpr"] == 0
    assert [p["threshold"] for p in pts[1:]] == [0.9, 0.7, 0.5]
    assert pts[-1]["fpr"] == 1.0 and pts[-1]["tpr"] == 1.0


def test_youden_prefers_highest_threshold_on_ties(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)]
    y = metrics.youden_threshold(scored(spark, rows)).first()
    assert y["threshold"] == 0.9
    assert y["sensitivity"] == 0.5 and y["specificity"] == 1.0


def test_operating_point_nearest_threshold_larger_on_ties(spark):
    curve = spark.createDataFrame([("s", 0, float("inf"), 0.0, 0.0), ("s", 1, 0.6, 0.1, 0.5),
                                   ("s", 2, 0.4, 0.3, 0.8)],
                                  "split string, point long, threshold double, fpr double, tpr double")
    p = metrics.operating_point(curve, 0.5).first()
    assert p["threshold"] == 0.6


def test_confusion_matrix_has_empty_cells(spark):
    cm = metrics.confusion_matrix(scored(spark, [(1, 0.9), (1, 0.8)]), 0.5).collect()
    cells = {(r["actual"], r["predicted"]): (r["n"], r["share"]) for r in cm}
    assert cells[(0, 0)] == (0, None) and cells[(1, 1)] == (2, 1.0) and cells[(1, 0)] == (0, 0.0)
