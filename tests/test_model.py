"""The MLlib fit solves the weighted L2 objective: it matches an independent Newton solution."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixaudit.operators import metrics, model
from pixaudit.plans import train
from pixaudit.plans.inputs import metadata, records


def newton(X, y, w, C):
    n, p = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(p + 1)
    for _ in range(100):
        pr = 1 / (1 + np.exp(-(Xb @ beta)))
        g = C * Xb.T @ (w * (pr - y))
        g[:p] += beta[:p]
        H = C * (Xb * (w * pr * (1 - pr))[:, None]).T @ Xb
        H[np.arange(p), np.arange(p)] += 1
        step = np.linalg.solve(H, g)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


@pytest.fixture(scope="module")
def prepared(spark, small):
    return model.prepare_pixels(metadata(spark, small), records(spark, small))


def test_moments_are_train_only_population(prepared, spark, small):
    pix = model.pixel_table(metadata(spark, small), records(spark, small)).where(F.col("split") == "train")
    X = np.stack([np.frombuffer(r["raw"], np.uint8) / 255.0 for r in pix.collect()])
    assert np.allclose(prepared.scaling.mean, X.mean(0)) and np.allclose(prepared.scaling.sd, X.std(0))
    assert np.all(prepared.scaling.scale[X.std(0) == 0] == 1.0)


@pytest.mark.parametrize("c", [0.01, 1.0])
def test_scores_match_newton(prepared, c):
    train = prepared.split("train")
    pdf = model.with_weights(train).select("image_id", "features", "label", "weight").toPandas()
    X = np.stack([v.toArray() for v in pdf["features"]])
    beta = newton(X, pdf["label"].to_numpy(float), pdf["weight"].to_numpy(), c)
    fitted = model.fit_logistic(train, c)
    got = model.score(fitted, train, ["image_id"]).toPandas().set_index("image_id")["score"]
    ref = 1 / (1 + np.exp(-(np.hstack([X, np.ones((len(X), 1))]) @ beta)))
    assert np.abs(got.loc[pdf["image_id"]].to_numpy() - ref).max() < 1e-4


def test_balanced_weights_sum_to_n(prepared):
    w = model.balanced_weights(prepared.split("train")).collect()
    n = sum(r["n_class"] for r in w)
    assert sum(r["n_class"] * r["weight"] for r in w) == pytest.approx(n)


def test_selection_ignores_test_rows(prepared):
    sel = model.select_model(prepared)
    changed = model.PreparedPixels(
        prepared.frame.withColumn("label", F.when(F.col("split") == "test", 1 - F.col("label"))
                                  .otherwise(F.col("label"))), prepared.scaling)
    sel2 = model.select_model(changed)
    assert (sel.c, sel.threshold) == (sel2.c, sel2.threshold)
    assert sel.search.where("chosen").count() == 1


def test_protocol_stores_its_choice_and_loads_it(spark, small, prepared, monkeypatch):
    sel = model.select_model(prepared)
    rows = {r["split"]: r for r in train.baseline_model_protocol(spark, small).collect()}
    want = metrics.evaluate_predictions(model.score(sel.model, prepared.split("test"), ["image_id", "split", "label"]), sel.threshold).first()
    assert [rows["test"][c] for c in ("C", "n", "tn", "fp", "fn", "tp")] == [sel.c, *[want[c] for c in ("n", "tn", "fp", "fn", "tp")]]
    stored = train._stored_model(spark, small).first()
    assert (stored["C"], stored["n_val_used"], stored["n_val_dropped"]) == (sel.c, sel.n_val_used, sel.n_val_dropped)
    assert stored["val_auc"] == pytest.approx(sel.val_auc)
    first = {r["image_id"]: r["score"] for r in train.fit_and_score(spark, small).collect()}
    fresh = model.score(model.fit_logistic(prepared.split("train"), 1.0), prepared.frame, ["image_id"]).collect()
    assert len(first) == len(fresh) and all(abs(first[r["image_id"]] - r["score"]) < 1e-6 for r in fresh)

    def refit(*_):
        raise AssertionError("trained again")

    monkeypatch.setattr(model, "prepare_pixels", refit)
    assert {r["split"]: r for r in train.baseline_model_protocol(spark, small).collect()} == rows
    assert {r["image_id"]: r["score"] for r in train.fit_and_score(spark, small).collect()} == first


def test_pixels_are_fitted_from_their_bytes_for_all_c_at_once(spark, prepared):
    assert prepared.frame.storageLevel.useMemory is False  # no copy of every pixel as a double is kept
    train = prepared.split("train")
    together = model.fit_pixels(train.union(train.where("label < 0")), model.C_GRID)
    for c, fitted in zip(model.C_GRID, together):
        alone = model.fit_pixels(train, [c])[0]
        assert np.abs(fitted.weights - alone.weights).max() < 1e-3 and abs(fitted.intercept - alone.intercept) < 1e-3
