"""Laws of the queries whose rows are not fixed: sketch rank errors, grouped splits, balanced samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixaudit.operators import compare, outliers, sites
from pixaudit.plans.inputs import metadata


@pytest.fixture(scope="module")
def meta(spark, medium):
    return metadata(spark, medium).cache()


def rank_interval(values: np.ndarray, x: float) -> tuple[int, int]:
    s = np.sort(values)
    return int(np.searchsorted(s, x, "left")), int(np.searchsorted(s, x, "right")) - 1


def test_approx_quartiles_within_one_percent_of_rank(meta):
    approx = compare.approx_intensity_quantiles(meta).collect()
    pdf = meta.select("label_name", *compare.INTENSITY_STATISTICS).toPandas()
    for r in approx:
        v = pdf.loc[pdf["label_name"] == r["class"], r["statistic"]].astype(float).to_numpy()
        v = v[~np.isnan(v)]
        assert r["n_images"] == len(v)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo, hi = rank_interval(v, r[name])
            target = p * (len(v) - 1)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1, (r["statistic"], r["class"], name)


def test_approx_zscores_bracketed_by_allowed_medians(meta):
    exact = {r["image_id"]: r for r in outliers.robust_zscores(meta).select("image_id", "z_mean", "z_std").collect()}
    approx = {r["image_id"]: r for r in outliers.approx_robust_zscores(meta).collect()}
    assert set(exact) == set(approx)
    for k, r in exact.items():
        for c in ("z_mean", "z_std"):
            if r[c] is None:
                continue
            assert approx[k][c] == pytest.approx(r[c], rel=0.05, abs=0.05)


def test_patient_grouped_split_laws(spark, meta):
    got = sites.patient_grouped_split(meta).toPandas()
    assert got["record_id"].is_unique
    per = got.dropna(subset=["patient_ref"]).groupby("patient_ref")["new_split"].nunique()
    assert (per == 1).all()
    again = sites.patient_grouped_split(meta.unionByName(meta.limit(5))).toPandas().drop_duplicates("record_id")
    assert dict(zip(got.record_id, got.new_split)) == dict(zip(again.record_id, again.new_split))
    # 20,000 made-up patient keys: group shares land within 0.01 of the targets
    many = spark.range(20000).select(F.col("id").alias("record_id"),
                                     F.concat(F.lit("p"), F.col("id").cast("string")).alias("patient_ref"))
    shares = sites.patient_grouped_split(many).groupBy("new_split").count().toPandas().set_index("new_split")["count"]
    for name, target in sites.SPLIT_SHARES:
        assert abs(shares[name] / 20000 - target) < 0.01


def test_class_balanced_sample_laws(meta):
    train = meta.where((F.col("split") == "train") & F.col("label").isin(0, 1))
    eligible = {r["record_id"] for r in train.select("record_id").collect()}
    kept = sites.class_balanced_sample(meta, seed=3).toPandas()
    assert kept["record_id"].is_unique and set(kept["record_id"]) <= eligible
    counts = train.withColumn("site_code", sites.site_key()).groupBy("site_code").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).toPandas()
    total_m = int(np.minimum(counts.n0, counts.n1).sum())
    by_class = kept.groupby("label").size()
    diff = abs(int(by_class.get(0, 0)) - int(by_class.get(1, 0)))
    assert diff <= 4 * np.sqrt(total_m) + 1
    again = sites.class_balanced_sample(meta, seed=3).toPandas()
    assert sorted(kept["record_id"]) == sorted(again["record_id"])
