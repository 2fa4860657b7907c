"""How the pixel baseline does at sites that it has not seen.

One logistic regression is fitted without each site, and one on all, with the
baseline's objective and each with its own scaling and class weights.  All are
fitted in the same passes over the training pixels (:mod:`pixaudit.operators.pixel_fit`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.operators.metrics import roc_auc
from pixaudit.operators.model import eligible_images
from pixaudit.operators.pixel_fit import fit_models, group_moments, pixel_matrix
from pixaudit.session import run_dir

ROWS_PER_PARTITION = 50_000


def training_images(images: DataFrame) -> DataFrame:
    """Images of split train that share neither pixels nor a patient with split test."""
    test = images.where("split = 'test'")
    return (images.where("split = 'train'").join(test.select("pixel_sha1").distinct(), "pixel_sha1", "left_anti")
            .join(test.where("patient_ref is not null").select("patient_ref").distinct(), "patient_ref", "left_anti"))


def fit_all(train: DataFrame, n_sites: int, c: float) -> tuple[np.ndarray, np.ndarray]:
    """(coefficients with the intercept last, counts per class) of the fits without site 0, 1, ... and of one on all.

    ``train`` has ``site`` (from 0), ``label`` and ``raw``.  Models that lack a class get NaN.
    """
    moments = group_moments(train)
    per_site = np.array([moments.get(s, np.zeros_like(next(iter(moments.values())))) for s in range(n_sites)])
    counts = np.vstack([per_site.sum(0) - per_site, per_site.sum(0)])[:, :2]
    return fit_models(train, [(s, c) for s in [*range(n_sites), -1]], per_site), counts


def evaluate_unseen_sites(records: DataFrame, c: float = 0.01) -> DataFrame:
    """Per site with test images: ``n_train``, ``n_test``, ``unseen_auc`` and ``seen_auc``.

    ``unseen_auc`` is the AUC on the site's test images of a fit on the
    training images of all other sites, ``seen_auc`` that of one fit on all
    training images.  Images without a site take no part.
    """
    spark = records.sparkSession
    images = (eligible_images(records).where("site_code is not null and split in ('train', 'test')")
              .select("record_id", "site_code", "patient_ref", "split", "label", F.sha1("raw").alias("pixel_sha1"), "raw"))
    codes = sorted(r[0] for r in images.select("site_code").distinct().collect())  # one per site
    site = (F.array_position(F.lit(codes), F.col("site_code")) - 1).cast("int").alias("site") if codes else F.lit(0).alias("site")
    small = images.drop("raw").dropDuplicates(["record_id"])
    used = training_images(small).select("record_id").union(small.where("split = 'test'").select("record_id"))
    folder = run_dir(spark, "site_images")
    (images.join(used, "record_id", "left_semi").dropDuplicates(["record_id"]).select("site_code", site, "split", "label", "raw")
     .repartition(1 + small.count() // ROWS_PER_PARTITION).write.partitionBy("split").parquet(folder))
    stored = spark.read.schema("site_code string, site int, label long, raw binary, split string").parquet(folder)
    test, train = stored.where("split = 'test'"), stored.where("split = 'train'")
    sizes = test.groupBy("site_code", "site").agg(F.count("*").alias("n_test"))
    if train.isEmpty():
        null = F.lit(None).cast("double")
        return sizes.select("site_code", F.lit(0).cast("long").alias("n_train"), "n_test", null.alias("unseen_auc"), null.alias("seen_auc"))
    coefficients, counts = fit_all(train, len(codes), c)

    @F.pandas_udf("array<double>")
    def scores(raw: pd.Series, site: pd.Series) -> pd.Series:
        x = pixel_matrix(raw) / 255.0
        odds = lambda own: np.einsum("ij,ij->i", x, own[:, :-1]) + own[:, -1]
        both = np.stack([odds(coefficients[site.to_numpy()]), odds(np.broadcast_to(coefficients[-1], (len(x), coefficients.shape[1])))])
        return pd.Series((1 / (1 + np.exp(-np.clip(both, -500, 500)))).round(12).T.tolist())

    scored = test.select("site_code", "label", F.posexplode(scores("raw", "site")).alias("model", "score")).where("not isnan(score)")
    auc = (roc_auc(scored, ["site_code", "model"]).groupBy("site_code")
           .agg(F.max(F.when(F.col("model") == 0, F.col("auc"))).alias("unseen_auc"),
                F.max(F.when(F.col("model") == 1, F.col("auc"))).alias("seen_auc")))
    n_train = F.element_at(F.lit([int(n) for n in counts.sum(1)]), F.col("site") + 1).cast("long")
    return sizes.join(auc, "site_code", "left").select("site_code", n_train.alias("n_train"), "n_test", "unseen_auc", "seen_auc")
