"""Metric intervals over patients and fits without a site, against plain NumPy versions on rows made up here."""

import numpy as np

from pixaudit.operators.intervals import metric_intervals
from pixaudit.operators.unseen_sites import evaluate_unseen_sites, fit_all, training_images


def plain_metrics(label, score, threshold):
    up, pos, neg = score >= threshold, label == 1, label == 0
    sens, spec = up[pos].mean(), (~up)[neg].mean()
    wins = (score[pos][:, None] > score[neg]).mean() + (score[pos][:, None] == score[neg]).mean() / 2
    return [(up == pos).mean(), sens, spec, (sens + spec) / 2, wins]


def test_intervals_agree_with_a_bootstrap_that_draws_patients(spark):
    rng = np.random.default_rng(1)
    patients = np.repeat(np.arange(60), rng.integers(1, 6, 60))
    label = rng.integers(0, 2, 60)[patients]
    score = np.round(np.clip(label * 0.2 + rng.normal(0.4, 0.2, 60)[patients] + rng.normal(0, 0.05, len(label)), 0, 1), 2)
    rows = spark.createDataFrame([(int(y), float(s), int(p)) for y, s, p in zip(label, score, patients)], "label long, score double, unit long")
    got = metric_intervals(rows, 0.5)
    drawn = []
    members = [np.flatnonzero(patients == p) for p in range(60)]
    for _ in range(4_000):
        at = np.concatenate([members[p] for p in rng.integers(0, 60, 60)])
        drawn.append(plain_metrics(label[at], score[at], 0.5))
    for (low, high), (want_low, want_high) in zip(got.values(), np.percentile(drawn, [2.5, 97.5], axis=0).T):
        allowed = (want_high - want_low) / 10 + 1 / len(label)
        assert abs(low - want_low) < allowed and abs(high - want_high) < allowed
    assert metric_intervals(rows, 0.5) == got != metric_intervals(rows, 0.5, seed=1)


def test_intervals_where_metrics_are_undefined(spark):
    rows = spark.createDataFrame([(1, 0.7, 1), (1, 0.2, 2)], "label long, score double, unit long")
    got = metric_intervals(rows, 0.5)
    assert got["specificity"] == got["roc_auc"] == (None, None) and got["sensitivity"] == (0.0, 1.0)
    assert metric_intervals(rows.where("false"), 0.5)["accuracy"] == (None, None)


def site_images(n, seed=0):
    """(record, site, patient, split, label, pixels) with a bright patch that follows the label; some pixels never vary."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = int(rng.integers(2))
        x = rng.integers(60, 140, (28, 28))
        x[5:9, 5:9] += 12 * label
        x[:, :3] = 0
        rows.append((i, "abc"[i % 3], f"p{i}" if i % 4 else None, "test" if i % 5 == 0 else "train", label, x.astype(np.uint8).tobytes()))
    return rows


def records(spark, rows):
    return spark.createDataFrame([(*r, 28, 28, 1, "uint8") for r in rows],
                                 "record_id long, site_code string, patient_ref string, split string, label long, raw binary, "
                                 "height long, width long, channels long, dtype string")


def plain_fit(x, y, c):
    """Coefficients on raw values (intercept last) of a weighted fit on standardised ones, by Newton's method."""
    mean, sd = x.mean(0), x.std(0)
    sd = np.where(sd > 0, sd, 1)
    z = np.hstack([(x - mean) / sd, np.ones((len(x), 1))])
    w = len(y) / 2 / np.bincount(y, minlength=2)[y]
    ridge = np.append(np.full(x.shape[1], 1 / c), 0)
    b = np.zeros(z.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-z @ b))
        b -= np.linalg.solve((z * (w * p * (1 - p))[:, None]).T @ z + np.diag(ridge), z.T @ (w * (p - y)) + ridge * b)
    return np.append(b[:-1] / sd, b[-1] - (b[:-1] * mean / sd).sum())


def test_fits_without_a_site_agree_with_separate_ones(spark, c=0.05):
    rows = [r for r in site_images(240) if r[3] == "train"]
    train = spark.createDataFrame([("abc".index(r[1]), r[4], r[5]) for r in rows], "site int, label long, raw binary")
    found, counts = fit_all(train, 3, c)
    x, y = np.array([np.frombuffer(r[5], np.uint8) / 255 for r in rows]), np.array([r[4] for r in rows])
    site = np.array(["abc".index(r[1]) for r in rows])
    score = lambda b: 1 / (1 + np.exp(-(x @ b[:-1] + b[-1])))
    for model in range(4):
        own = site != model
        assert counts[model].tolist() == np.bincount(y[own]).tolist()
        assert np.abs(score(found[model]) - score(plain_fit(x[own], y[own], c))).max() < 5e-4


def test_fits_where_some_partitions_are_empty(spark):
    rows = [("abc".index(r[1]), r[4], r[5]) for r in site_images(60)]
    train = spark.createDataFrame(rows, "site int, label long, raw binary")
    found, counts = fit_all(train.union(train.where("site < 0")), 3, 0.05)
    assert counts[3].sum() == 60 and np.isfinite(found).all()


def test_a_sites_training_images_never_change_its_unseen_auc(spark):
    rows = site_images(150)
    result = lambda r: {x.site_code: x for x in evaluate_unseen_sites(records(spark, r)).collect()}
    before = result(rows)
    after = result([r if r[1] != "b" or r[3] == "test" else (*r[:4], 1 - r[4], r[5][::-1]) for r in rows])
    assert before["b"].unseen_auc == after["b"].unseen_auc and before["b"].n_train == after["b"].n_train
    assert before["a"].unseen_auc != after["a"].unseen_auc and before["b"].seen_auc != after["b"].seen_auc


def test_sites_without_test_images_a_class_or_training_images(spark):
    rows = [r for r in site_images(90) if r[1] != "c" or r[3] == "train"]
    got = {r.site_code: r for r in evaluate_unseen_sites(records(spark, rows + rows[:10])).collect()}
    assert set(got) == {"a", "b"} and got["a"].n_test == sum(r[1] == "a" and r[3] == "test" for r in rows)
    one_class = [(*r[:4], 1, r[5]) if r[3] == "test" else r for r in rows]
    assert {r.unseen_auc for r in evaluate_unseen_sites(records(spark, one_class)).collect()} == {None}
    assert {(r.n_train, r.seen_auc) for r in evaluate_unseen_sites(records(spark, [r for r in rows if r[3] == "test"])).collect()} == {(0, None)}


def test_training_images_share_neither_pixels_nor_patient_with_test(spark):
    rows = [(1, "test", "h1", "p1"), (2, "train", "h1", None), (3, "train", "h2", "p1"), (4, "train", "h3", None), (5, "train", "h4", "p2"),
            (6, "test", "h5", None)]
    images = spark.createDataFrame(rows, "record_id long, split string, pixel_sha1 string, patient_ref string")
    assert sorted(r.record_id for r in training_images(images).collect()) == [4, 5]
