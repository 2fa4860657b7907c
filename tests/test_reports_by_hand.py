"""Reports over a few images whose results are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pixaudit.operators import compare, metrics, outliers

NAMES = {0: "normal", 1: "pneumonia"}


def images(spark, rows):
    """Metadata of made-up images given as (split, label, mean, SD)."""
    rows = [(f"{s}_{i:05d}", s, i, y, NAMES[y], float(m), float(d), float(m), 0.0, 255.0, f"hash{i}")
            for i, (s, y, m, d) in enumerate(rows)]
    return spark.createDataFrame(rows, "image_id string, split string, split_index long, label long, label_name string, "
                                       "mean_intensity double, std_intensity double, median_intensity double, "
                                       "min_intensity double, max_intensity double, pixel_sha1 string")


@pytest.fixture(scope="module")
def few(spark):
    return images(spark, [("train", 0, 10, 1), ("train", 0, 20, 3), ("train", 1, 30, 2), ("train", 1, 50, 4), ("test", 1, 40, 6)])


def test_split_summary(few):
    rows = {r["split"]: r.asDict() for r in compare.split_summary(few).collect()}
    values = {s: [v for v in r.values() if isinstance(v, (int, float))] for s, r in rows.items()}
    assert {4, 2, 50.0} <= set(values["train"]) and {1, 0, 100.0} <= set(values["test"]) and {5, 2, 3, 60.0} <= set(values["all"])


def test_intensity_by_class(few):
    rows = {(r["statistic"], r["class"]): r for r in compare.intensity_by_class(few, ["mean_intensity"]).collect()}
    r = next(v for k, v in rows.items() if k[1] == "pneumonia")
    assert (r["n_images"], r["mean"], r["sd"], r["q1"], r["median"], r["q3"]) == (3, 40.0, 10.0, 35.0, 40.0, 45.0)


def test_class_moments_and_effect_size(few):
    moments = [r.asDict() for r in compare.class_moments(few, ["mean_intensity"]).collect()]
    pooled = next(r for r in moments if r["split"] == "all" and r["label"] == 1)
    assert 3 in pooled.values() and 40.0 in pooled.values() and 100.0 in pooled.values()
    train = next(r.asDict() for r in compare.intensity_effect_size(few, ["mean_intensity"]).collect() if r["split"] == "train")
    # Means 15 and 40; pooled variance (50 + 200) / 2, so d = 25 / 11.18.
    assert {15.0, 40.0, 25.0, 2.24} <= {v for v in train.values() if isinstance(v, float)}


def test_unusual_images_are_ranked_within_their_reason(spark):
    # Medians 100 and 10, median absolute deviations 1 and 1.
    rows = [("train", 0, 100 + d, 10 + d) for d in (-1, -1, -1, 0, 0, 0, 1, 1, 1)] + [("val", 1, 20, 10), ("val", 1, 40, 10), ("val", 0, 100, 90)]
    got = [(r["reason"], r["image_id"], r["rank_in_reason"]) for r in outliers.unusual_images(images(spark, rows)).collect()]
    by_reason = {reason: [i for r, i, _ in got if r == reason] for reason, _, _ in got}
    assert sorted(by_reason.values()) == [["val_00009", "val_00010"], ["val_00011"]]
    assert sorted(r for _, _, r in got) == [1, 1, 2]


def test_auc_and_threshold_with_billions_of_rows_per_class(spark, monkeypatch):
    n = 4_000_000_000
    counts = spark.createDataFrame([("val", 0.9, 3 * n // 4, n // 4, n, n), ("val", 0.1, n // 4, 3 * n // 4, n, n)],
                                   "split string, score double, pos long, neg long, P long, N long")
    monkeypatch.setattr(metrics, "score_counts", lambda scored, group=None: counts)
    assert metrics.roc_auc(counts).first()["auc"] == pytest.approx(0.75)
    best = metrics.youden_threshold(counts).first()
    assert (best["threshold"], best["sensitivity"], best["specificity"]) == (0.9, 0.75, 0.75)


def test_metric_text_leaves_missing_values_empty(spark):
    row = spark.createDataFrame([("test", None, 0.5, 3, 2 / 3, None, 0.5, None, None, 0, 1, 0, 2)],
                                "split string, C double, threshold double, n long, accuracy double, sensitivity double, "
                                "specificity double, balanced_accuracy double, roc_auc double, tn long, fp long, fn long, tp long")
    got = metrics.format_metrics(row, None).first()
    assert (got["C"], got["accuracy"], got["sensitivity"], got["roc_auc"], got["n"]) == ("", "0.6667", "", "", "3")


def test_stored_model_scores_as_the_fitted_one(spark, small):
    from pixaudit.operators import model
    from pixaudit.plans import train

    rows = train.save_baseline_model(spark, small)
    assert rows.count() == 785 and rows.select("C", "threshold").distinct().count() == 1
    again = train.save_baseline_model(spark, small)
    assert rows.exceptAll(again).count() == 0
    score, _ = model.stored_score(rows, F.col("raw"))
    c = rows.first()["C"]
    prepared = train._prepared(spark, small)
    fitted = {r["image_id"]: r["score"] for r in train.fit_and_score(spark, small, c).collect()}
    pixels = model.pixel_table(train.metadata(spark, small), train.records(spark, small))
    got = {r["image_id"]: r["s"] for r in pixels.select("image_id", score.alias("s")).collect()}
    assert prepared.frame.count() == len(got) and all(abs(fitted[i] - s) < 1e-6 for i, s in got.items())
