"""Shares of each pixel's variance, against a plain NumPy version on images made up here."""

import numpy as np

from pixaudit.operators.pixel_map import pixel_acquisition_map

SCHEMA = ("record_id long, site_code string, split string, label long, raw binary, height long, width long, channels long, "
          "dtype string")


def plain_shares(x, *groups):
    total = ((x - x.mean(0)) ** 2).sum(0)
    out = []
    for group in groups:
        between = sum((group == g).sum() * (x[group == g].mean(0) - x.mean(0)) ** 2 for g in set(group))
        out.append(np.divide(between, total, out=np.full(len(total), np.nan), where=total > 0))
    return out


def test_shares_agree_with_numpy_and_repeats_count_once(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(120):
        site, label = ["a", "b", None, ""][i % 4], int(rng.integers(2))
        x = rng.integers(50, 90, 784)
        x[0] = 7  # never varies
        x[1] = 10 * (i % 4)  # the site alone
        x[2] = 200 * label
        rows.append((i, site, ("train", "val", "test")[i % 3], label, x.astype(np.uint8).tobytes(), 28, 28, 1, "uint8"))
    other = [(900, "a", "holdout", 1, bytes(784), 28, 28, 1, "uint8"), (901, "a", "train", 7, bytes(784), 28, 28, 1, "uint8")]
    got = pixel_acquisition_map(spark.createDataFrame(rows + rows[:30] + other, SCHEMA)).toPandas().sort_values("feature")
    x = np.array([np.frombuffer(r[4], np.uint8) for r in rows], float)
    site, label = np.arange(120) % 4, np.array([r[3] for r in rows])
    by_site, by_label, by_both = plain_shares(x, site, label, site * 2 + label)
    assert got["feature"].tolist() == list(range(784)) and got.iloc[0, 1:].isna().all()
    for column, want in zip(got.columns[1:], (by_site, by_label, by_both - by_site)):
        assert np.abs(got[column].to_numpy(float)[1:] - want[1:]).max() < 1e-6
    assert got["site_share"].iloc[1] == got["class_share"].iloc[2] == 1


def test_without_images_every_share_is_null(spark):
    got = pixel_acquisition_map(spark.createDataFrame([], SCHEMA)).collect()
    assert len(got) == 784 and {tuple(r)[1:] for r in got} == {(None, None, None)}
