"""Logistic-regression baseline: features, scaling, weighted fits, selection and scoring.

The objective is ``C * sum(w * logloss) + |beta|^2 / 2`` with an unpenalised
intercept.  MLlib minimises ``sum(w * logloss) / sum(w) + regParam * |beta|^2 / 2``,
the same problem divided by ``C * sum(w)``, so ``regParam = 1 / (C * sum(w))``.
Features are centred and scaled by train-only means and population SDs
(scale 1 for constant features) before the fit, with MLlib's own
standardisation off.  MLlib fits the models on a few statistics per image.  It
holds every feature as a double, eight times the size of the pixels, for each
fit; models on pixels solve the same problem from the bytes instead
(:mod:`pixaudit.operators.pixel_fit`).  Only per-feature moments and
coefficients reach the driver; their size is the image size, not the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.functions.pixels import scaled_pixels_udf
from pixaudit.operators.duplicates import kept_rows
from pixaudit.operators.pixel_fit import fit_models, group_moments, mean_and_variance, pixel_matrix
from pixaudit.session import run_dir

C_GRID = (0.001, 0.01, 0.1, 1.0)
DEFAULT_THRESHOLD = 0.5
SPLITS = ("train", "val", "test")
FIVE_STATS = ["mean_intensity", "std_intensity", "min_intensity", "max_intensity", "median_intensity"]


def eligible_images(meta: DataFrame, shape: tuple[int, int] = (28, 28)) -> DataFrame:
    """Images the baseline may use: uint8, the expected shape with one channel, label 0/1, known split."""
    h, w = shape
    return meta.where((F.col("dtype") == "uint8") & (F.col("height") == h) & (F.col("width") == w)
                      & (F.col("channels") == 1) & F.col("label").isin(0, 1) & F.col("split").isin(*SPLITS))


def pixel_table(meta: DataFrame, records: DataFrame, shape: tuple[int, int] = (28, 28)) -> DataFrame:
    """Eligible images with their raw pixels, one row per record_id."""
    elig = eligible_images(meta, shape).select("record_id", "image_id", "split", "label", "pixel_sha1")
    return records.select("record_id", "raw").join(elig, "record_id").dropDuplicates(["record_id"])


@dataclass
class Scaling:
    """Per-feature centring and scaling from the train split."""

    mean: np.ndarray
    sd: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        return np.where(self.sd > 0, self.sd, 1.0)


def train_moments(features: DataFrame, col: str = "features") -> Scaling:
    """Means and population SDs of a vector column (one distributed aggregation)."""
    row = features.select(Summarizer.metrics("mean", "variance", "count").summary(F.col(col)).alias("s")) \
        .select("s.mean", "s.variance", "s.count").first()
    n = int(row["count"])
    mean = row["mean"].toArray()
    var = row["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
    return Scaling(mean=mean, sd=np.sqrt(np.maximum(var, 0.0)))


def pixel_moments(pixels: DataFrame) -> Scaling:
    """Means and population SDs of byte / 255 over images of one size, from exact sums of the bytes."""
    found = group_moments(pixels.select(F.lit(0).alias("site"), "label", "raw"))
    mean, variance = mean_and_variance(found[0]) if found else (np.zeros(0), np.zeros(0))
    return Scaling(mean=mean, sd=np.sqrt(variance))


def moments_frame(spark: SparkSession, scaling: Scaling) -> DataFrame:
    """One row per feature: feature, mean, sd, scale."""
    rows = [(int(j), float(m), float(s), float(c))
            for j, (m, s, c) in enumerate(zip(scaling.mean, scaling.sd, scaling.scale))]
    return spark.createDataFrame(rows, "feature long, mean double, sd double, scale double")


def pixel_features(pixels: DataFrame, scaling: Scaling | None = None, out: str = "features") -> DataFrame:
    """``pixels`` and a vector of byte / 255, standardised when ``scaling`` is given."""
    udf = scaled_pixels_udf(None if scaling is None else scaling.mean,
                            None if scaling is None else scaling.scale)
    return pixels.withColumn(out, array_to_vector(udf(F.col("raw"))))


def column_features(meta: DataFrame, columns: list[str], scaling: Scaling | None = None,
                    out: str = "features") -> DataFrame:
    """A vector of metadata columns, standardised when ``scaling`` is given."""
    vals = [F.col(c).cast("double") for c in columns]
    if scaling is not None:
        vals = [(v - F.lit(float(m))) / F.lit(float(s)) for v, m, s in zip(vals, scaling.mean, scaling.scale)]
    return meta.withColumn(out, array_to_vector(F.array(*vals)))


def balanced_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per class: its count and weight ``n / (2 * n_class)``."""
    counts = train.groupBy(label).agg(F.count("*").alias("n_class"))
    total = train.agg(F.count("*").alias("n"))
    return counts.crossJoin(F.broadcast(total)).select(
        label, "n_class", (F.col("n") / (F.lit(2.0) * F.col("n_class"))).alias("weight"))


def with_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Train rows with their class weight in ``weight`` (two-row side, broadcast)."""
    w = balanced_weights(train, label).select(label, "weight")
    return train.join(F.broadcast(w), label)


@dataclass
class PixelModel:
    """A fit on pixel values from 0 to 1: a coefficient per pixel, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, raw: Column) -> Column:
        """P(label = 1) of uint8 pixels, to 12 decimals, so that identical images score alike in whatever batch they come."""
        weights, intercept = self.weights, self.intercept

        @F.pandas_udf("double")
        def scored(pixels: pd.Series) -> pd.Series:
            odds = [pixel_matrix(pixels.iloc[at:at + 2_000]) / 255.0 @ weights + intercept for at in range(0, len(pixels), 2_000)]
            return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *odds]), -500, 500)))).round(12)

        return scored(raw)


def fit_pixels(train: DataFrame, grid) -> list[PixelModel]:
    """The weighted L2 logistic regression on the standardised pixels of ``raw`` for each C, all in the same passes."""
    images = train.select(F.lit(0).alias("site"), "label", "raw")
    found = fit_models(images, [(-1, float(c)) for c in grid], np.array([group_moments(images)[0]]))
    if np.isnan(found).any():
        raise ValueError("the training images lack a class")
    return [PixelModel(f[:-1], float(f[-1])) for f in found]


def fit_logistic(train: DataFrame, c: float, features: str = "features", max_iter: int = 2000,
                 tol: float = 1e-9) -> LogisticRegressionModel | PixelModel:
    """Fit the weighted L2 logistic regression on already standardised features, or on pixels where ``train`` has ``raw``."""
    if "raw" in train.columns:
        return fit_pixels(train, [c])[0]
    weighted = with_weights(train).withColumn("_y", F.col("label").cast("double"))
    total_w = weighted.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(featuresCol=features, labelCol="_y", weightCol="weight",
                            regParam=1.0 / (c * total_w), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    return lr.fit(weighted)


def score(model: LogisticRegressionModel | PixelModel, frame: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
    """P(label = 1) per row in ``score``."""
    if isinstance(model, PixelModel):
        return frame.select(*keep, model.score(F.col("raw")).alias("score"))
    m = model.copy()
    m.setFeaturesCol(features)
    out = m.transform(frame.select(*keep, features))
    return out.select(*keep, vector_to_array("probability")[1].alias("score"))


@dataclass
class PreparedPixels:
    """The eligible images, stored for repeated passes, with their pixels in ``raw`` and, made when read, as standardised vectors."""

    frame: DataFrame
    scaling: Scaling

    def split(self, name: str) -> DataFrame:
        return self.frame.where(F.col("split") == name)


def prepare_pixels(meta: DataFrame, records: DataFrame, shape: tuple[int, int] = (28, 28)) -> PreparedPixels:
    """Store every eligible image once, by split, and find the train-only moments that scale it."""
    pixels = pixel_table(meta, records, shape).select("image_id", "label", "pixel_sha1", "raw", "split")
    path = run_dir(records.sparkSession, "model_images")
    pixels.write.partitionBy("split").parquet(path)
    stored = records.sparkSession.read.schema(pixels.schema).parquet(path)
    scaling = pixel_moments(stored.where(F.col("split") == "train"))
    return PreparedPixels(pixel_features(stored, scaling), scaling)


MODEL_SCHEMA = ("feature long, mean double, scale double, coefficient double, C double, threshold double, "
                "val_auc double, val_sensitivity double, val_specificity double, n_val_used long, n_val_dropped long")


def model_rows(spark: SparkSession, sel: Selection) -> DataFrame:
    """The chosen model as a table: a row per feature, one for the intercept (-1), and the figures of the choice."""
    chosen = (float(sel.c), sel.threshold, sel.val_auc, sel.val_sensitivity, sel.val_specificity, sel.n_val_used,
              sel.n_val_dropped)
    return spark.createDataFrame([(*row, *chosen) for row in coefficient_rows(sel.model, sel.scaling)], MODEL_SCHEMA)


def coefficient_rows(model: PixelModel, scaling: Scaling) -> list[tuple]:
    """(feature, mean, scale, coefficient of the standardised feature) per feature, after the intercept as feature -1."""
    return [(-1, None, None, float(model.intercept + model.weights @ scaling.mean)),
            *[(j, float(m), float(s), float(b * s) if sd > 0 else 0.0)
              for j, (m, s, b, sd) in enumerate(zip(scaling.mean, scaling.scale, model.weights, scaling.sd))]]


def stored_score(model_table: DataFrame, raw: Column) -> tuple[Column, float | None]:
    """P(label = 1) of uint8 pixels under a stored model, and the model's threshold if one was chosen."""
    rows = model_table.orderBy("feature").collect()
    weights = np.array([r.coefficient / r.scale for r in rows[1:]])
    intercept = rows[0].coefficient - float(weights @ np.array([r.mean for r in rows[1:]]))
    return PixelModel(weights, intercept).score(raw), rows[0].asDict().get("threshold")


def border_share(model_table: DataFrame, raw: Column, border: int = 3, shape: tuple[int, int] = (28, 28)) -> Column:
    """Share of the model's evidence, |coefficient * standardised value|, in the outermost ``border`` rows and columns."""
    rows = model_table.where("feature >= 0").orderBy("feature").collect()
    coefficient, mean, scale = (np.array([r[c] for r in rows]) for c in ("coefficient", "mean", "scale"))
    outside = np.ones(shape, bool)
    outside[border:shape[0] - border, border:shape[1] - border] = False
    outside = outside.ravel()

    @F.pandas_udf("double")
    def share(pixels: pd.Series) -> pd.Series:
        out = [np.zeros(0)]
        for at in range(0, len(pixels), 2_000):
            evidence = np.abs(coefficient * (pixel_matrix(pixels.iloc[at:at + 2_000]) / 255.0 - mean) / scale)
            total = evidence.sum(axis=1)
            out.append(np.divide(evidence[:, outside].sum(axis=1), total, out=np.full(len(total), np.nan), where=total > 0))
        return pd.Series(np.concatenate(out))

    return share(raw)


def leak_free(frame: DataFrame, split: str = "val") -> DataFrame:
    """Rows of ``split`` whose pixel hash occurs in no train row."""
    return kept_rows(frame, split, "train")


@dataclass
class Selection:
    """The chosen model and the figures behind the choice."""

    c: float
    model: PixelModel
    threshold: float
    val_auc: float | None
    val_sensitivity: float | None
    val_specificity: float | None
    n_val_used: int
    n_val_dropped: int
    search: DataFrame
    scaling: Scaling


def select_model(prepared: PreparedPixels, grid=C_GRID) -> Selection:
    """One fit per C on train; the best AUC on leak-free validation wins, first in grid order on ties.

    The threshold maximises TPR - FPR on the same validation rows.  Test rows
    take no part in any choice.
    """
    from pixaudit.operators.metrics import roc_auc, youden_threshold

    spark = prepared.frame.sparkSession
    fits = fit_pixels(prepared.split("train"), grid)
    val = leak_free(prepared.frame.select("split", "label", "pixel_sha1", "raw"), "val")
    path = run_dir(spark, "validation_scores")
    val.select("label", F.posexplode(F.array(*[m.score(F.col("raw")) for m in fits])).alias("fit", "score")).write.parquet(path)
    scored = spark.read.parquet(path)
    n_used, n_all = scored.where("fit = 0").count(), prepared.split("val").count()
    aucs = {r["fit"]: float(r["auc"]) for r in roc_auc(scored, ["fit"]).collect()}
    rows = [(i, float(c), aucs.get(i)) for i, c in enumerate(grid)]
    best_i = max(range(len(rows)), key=lambda i: (rows[i][2] if rows[i][2] is not None else -1.0, -i))
    c, model = grid[best_i], fits[best_i]
    y = youden_threshold(scored.where(F.col("fit") == best_i), ["fit"]).first()
    if y is None:  # validation lacks a class: no curve to choose from
        y = {"threshold": DEFAULT_THRESHOLD, "sensitivity": None, "specificity": None}
    search = spark.createDataFrame(
        [(float(cv), auc, i == best_i, int(n_used), int(n_all - n_used)) for i, cv, auc in rows],
        "C double, val_auc double, chosen boolean, n_val_used long, n_val_dropped long")
    return Selection(c=c, model=model, threshold=float(y["threshold"]), val_auc=rows[best_i][2],
                     val_sensitivity=y["sensitivity"], val_specificity=y["specificity"],
                     n_val_used=int(n_used), n_val_dropped=int(n_all - n_used), search=search,
                     scaling=prepared.scaling)
