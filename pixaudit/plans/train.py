"""Train entry points: the logistic baseline and the metric reports built on it.

Protocol: fit on train, choose C and the threshold on validation cleaned of
images whose pixels occur in train, and evaluate test once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.functions.numeric import round_half_away
from pixaudit.functions.positions import rank_within
from pixaudit.functions.times import utc_date
from pixaudit.operators import metrics, model, pixel_map, unseen_sites
from pixaudit.operators.feed import UNKNOWN_SITE, valid_deliveries
from pixaudit.operators.intervals import METRICS, metric_intervals
from pixaudit.operators.sites import site_key
from pixaudit.plans.inputs import metadata, records
from pixaudit.session import run_dir
from pixaudit.sources.stored import stored_table
from pixaudit.sources.tables import read_table, table_path

MODEL_CODE = ["pixaudit.operators.model", "pixaudit.operators.pixel_fit", "pixaudit.functions.pixels"]
ROUNDED = ["threshold", "accuracy", "sensitivity", "specificity", "balanced_accuracy", "roc_auc"]


def _prepared(spark: SparkSession, data_dir: str) -> model.PreparedPixels:
    return model.prepare_pixels(metadata(spark, data_dir), records(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pixel train mean, population SD and scale."""
    pixels = model.pixel_table(metadata(spark, data_dir), records(spark, data_dir)).where(F.col("split") == "train")
    return model.moments_frame(spark, model.pixel_moments(pixels))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train class counts and balancing weights."""
    train = model.eligible_images(metadata(spark, data_dir)).where(F.col("split") == "train")
    return model.balanced_weights(train)


def _fitted(spark: SparkSession, data_dir: str, c: float) -> DataFrame:
    """Scaling and coefficients of the fit at ``c``, made on the first call and loaded afterwards."""
    def fit() -> DataFrame:
        prepared = _prepared(spark, data_dir)
        rows = model.coefficient_rows(model.fit_logistic(prepared.split("train"), c), prepared.scaling)
        return spark.createDataFrame(rows, "feature long, mean double, scale double, coefficient double")

    return stored_table(spark, f"fitted_model-C{c!r}", [table_path(data_dir, "image_records")], fit, code=MODEL_CODE)


def fit_and_score(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit at one C, store the fit, and score every eligible image of every split with it."""
    score, _ = model.stored_score(_fitted(spark, data_dir, float(c)), F.col("raw"))
    return model.pixel_table(metadata(spark, data_dir), records(spark, data_dir)).select("image_id", "split", "label", score.alias("score"))


def select_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC per C of the grid and the chosen C."""
    return model.select_model(_prepared(spark, data_dir)).search


def _as_csv(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write a few rows as one CSV file with a header, and return them."""
    found = rows.sparkSession.createDataFrame(rows.collect(), rows.schema)
    found.coalesce(1).write.mode("overwrite").option("header", True).option("emptyValue", "").csv(f"{out_dir}/model_metrics")
    return found


def baseline_model_protocol(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test metrics of the chosen model and of an always-positive predictor, 4 decimals, also written as CSV.

    The model is stored with the figures that it was chosen by, and trained
    again only when the images change.
    """
    test, threshold = _scored_test(spark, data_dir)
    c = _stored_model(spark, data_dir).first()["C"]
    rows = metrics.compare_to_constant(test.withColumn("split", F.lit("test")), threshold).where(F.col("name") != "val")
    out = rows.select(
        F.col("name").alias("split"),
        F.when(F.col("name") == "test", F.lit(c)).cast("double").alias("C"),
        *[round_half_away(c, 4).alias(c) if c in ROUNDED else F.col(c) for c in ["threshold", "n", *metrics.METRIC_COLUMNS[1:6]]],
        "tn", "fp", "fn", "tp")
    return _as_csv(out.select("split", "C", "threshold", "n", "accuracy", "sensitivity", "specificity",
                              "balanced_accuracy", "roc_auc", "tn", "fp", "fn", "tp"),
                   out_dir or run_dir(spark, "baseline_model_protocol"))


def export_metrics(spark: SparkSession, data_dir: str, c: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Heuristic-score test metrics and the constant baseline as text, also written as one CSV file."""
    scored = metrics.heuristic_scores(metadata(spark, data_dir))
    rows = metrics.compare_to_constant(scored, _val_threshold(scored)).where(F.col("name") != "val")
    rows = rows.withColumn("C", F.when(F.col("name") == "test", F.lit(float(c))))
    return _as_csv(metrics.format_metrics(rows, None, name_col="name"), out_dir or run_dir(spark, "export_metrics"))


def feature_ablation(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Validation and test AUC of models on SD alone, five statistics and all pixels."""
    meta = model.eligible_images(metadata(spark, data_dir))
    out = []
    for name, cols in [("std", ["std_intensity"]), ("five_stats", model.FIVE_STATS)]:
        train = meta.where(F.col("split") == "train")
        scaling = model.train_moments(model.column_features(train, cols))
        frame = model.column_features(meta, cols, scaling)
        fitted = model.fit_logistic(frame.where(F.col("split") == "train"), c)
        out.append((name, len(cols), fitted, frame))
    prepared = _prepared(spark, data_dir)
    out.append(("pixels", len(prepared.scaling.mean), model.fit_logistic(prepared.split("train"), c),
                prepared.frame))
    rows = []
    for name, k, fitted, frame in out:
        evals = model.leak_free(frame, "val").unionByName(frame.where(F.col("split") == "test"),
                                                          allowMissingColumns=True)
        auc = metrics.roc_auc(model.score(fitted, evals, ["image_id", "split", "label"]))
        rows.append(auc.groupBy().agg(
            F.max(F.when(F.col("split") == "val", F.col("auc"))).alias("val_auc"),
            F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"))
            .select(F.lit(name).alias("features"), F.lit(k).cast("long").alias("n_features"), "val_auc", "test_auc"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def _stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline of these images, trained on the first call and loaded afterwards."""
    def choose() -> DataFrame:
        return model.model_rows(spark, model.select_model(_prepared(spark, data_dir)))

    return stored_table(spark, "baseline_model", [table_path(data_dir, "image_records")], choose, code=MODEL_CODE)


def save_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, choose and store the baseline; its scaling, coefficients, C and threshold."""
    return _stored_model(spark, data_dir).select("feature", "mean", "scale", "coefficient", "C", "threshold")


def score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of pneumonia for valid incoming 28x28 uint8 deliveries, by the stored model."""
    feed = valid_deliveries(read_table(spark, data_dir, "scan_feed"))
    score, threshold = model.stored_score(_stored_model(spark, data_dir), F.col("pixels"))
    # Pixels are scored where they lie; only ids and scores are shuffled to drop repeats.
    return (feed.where((F.col("dtype") == "uint8") & (F.col("height") == 28) & (F.col("width") == 28) & (F.col("channels") == 1))
            .select("delivery_id", score.alias("score")).dropDuplicates(["delivery_id"])
            .withColumn("predicted", F.col("score") >= threshold))


def _scored_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float]:
    """The stored baseline's score of every eligible test image, with its site, scanner and time, and the threshold.

    Pixels are scored where they lie.
    """
    table = _stored_model(spark, data_dir)
    score, threshold = model.stored_score(table, F.col("raw"))
    images = model.eligible_images(records(spark, data_dir)).where(F.col("split") == "test")
    return images.select("record_id", "label", "site_code", "device_id", "patient_ref", "acquired_at", score.alias("score"),
                         model.border_share(table, F.col("raw")).alias("border_share")) \
        .dropDuplicates(["record_id"]), threshold


def test_metric_intervals(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The baseline's test metrics with 95 % confidence intervals over patients.

    Images of one patient are drawn together; an image without a patient is a
    unit of its own.
    """
    scored, threshold = _scored_test(spark, data_dir)
    unit = F.when(F.col("patient_ref").isNotNull(), F.struct(F.col("patient_ref"), F.lit(None).cast("long").alias("record"))) \
        .otherwise(F.struct(F.lit(None).cast("string").alias("patient_ref"), F.col("record_id").alias("record")))
    path = run_dir(spark, "scored_test_images")
    scored.select("label", "score", F.to_json(unit).alias("unit"), F.lit("test").alias("split")).write.parquet(path)
    scored = spark.read.parquet(path)
    found = metrics.evaluate_predictions(scored, threshold).first()
    n_units = scored.select("unit").distinct().count()
    intervals = metric_intervals(scored, threshold, seed)
    rows = [(m, found and found[m], *(intervals[m] if found and found[m] is not None else (None, None)), n_units) for m in METRICS]
    return spark.createDataFrame(rows, "metric string, value double, ci_low double, ci_high double, n_units long")


def unseen_site_evaluation(spark: SparkSession, data_dir: str, c: float = 0.01) -> DataFrame:
    """Each site's test AUC of the baseline fitted without that site, beside that of one fitted on all sites."""
    return unseen_sites.evaluate_unseen_sites(records(spark, data_dir), c)


def pixel_acquisition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each pixel's variance the site explains, and how much the class."""
    return pixel_map.pixel_acquisition_map(records(spark, data_dir))


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline's test metrics over all images and per site, scanner and quarter of acquisition."""
    scored, threshold = _scored_test(spark, data_dir)
    day = utc_date("acquired_at")
    values = {"all": F.lit("all"), "site": F.col("site_code"), "scanner": F.col("device_id"),
              "period": F.when(day.isNotNull(), F.format_string("%d-Q%d", F.year(day), F.quarter(day)))}
    groups = F.array(*[F.struct(F.lit(d).alias("dimension"), F.coalesce(v, F.lit(UNKNOWN_SITE)).alias("value"))
                       for d, v in values.items()])
    rows = scored.select("label", "score", F.inline(groups))
    return metrics.evaluate_predictions(rows, threshold, ["dimension", "value"]).select(
        "dimension", "value", "n", "tn", "fp", "fn", "tp", "accuracy", "sensitivity", "specificity", "balanced_accuracy", "roc_auc")


def per_site_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and observed pneumonia rate per site and decile of the baseline's test scores."""
    scored, _ = _scored_test(spark, data_dir)
    return metrics.calibration_by_group(scored.withColumn("site_code", site_key()), "site_code")


def misclassified_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test images the baseline gets wrong, worst first, with the share of the evidence at the image border."""
    scored, threshold = _scored_test(spark, data_dir)
    wrong = scored.where((F.col("score") >= threshold).cast("long") != F.col("label")) \
        .join(metadata(spark, data_dir).select("record_id", "image_id"), "record_id")
    ranked = rank_within(wrong.withColumn("_one", F.lit(0)).withColumn("_right", -F.abs(F.col("label") - F.col("score"))),
                         "_one", ["_right", "image_id"], "_rank")
    return ranked.select((F.col("_rank") + 1).alias("rank"), "image_id", "label", "score", "border_share", "site_code", "device_id")


# Metric reports on the model-free heuristic score ----------------------------------------------------------------

def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.heuristic_scores(metadata(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per split of the heuristic score."""
    return metrics.roc_curve(_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per split of the heuristic score."""
    return metrics.roc_auc(_scores(spark, data_dir))


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youden-optimal threshold per split of the heuristic score."""
    return metrics.youden_threshold(_scores(spark, data_dir))


def evaluate_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and metrics per split at a threshold."""
    return metrics.evaluate_predictions(_scores(spark, data_dir), threshold)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Actual by predicted counts per split with shares of the actual class."""
    return metrics.confusion_matrix(_scores(spark, data_dir), threshold)


def _val_threshold(scored: DataFrame) -> float:
    """The validation split's Youden threshold; 0.5 when validation lacks a class."""
    row = metrics.youden_threshold(scored.where(F.col("split") == "val")).first()
    return model.DEFAULT_THRESHOLD if row is None else row["threshold"]


def operating_point(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Per split, the ROC point nearest the validation-chosen threshold."""
    scored = _scores(spark, data_dir)
    t = _val_threshold(scored) if threshold is None else threshold
    return metrics.operating_point(metrics.roc_curve(scored), t)


def compare_to_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the score, of always-positive, and validation metrics."""
    scored = _scores(spark, data_dir)
    return metrics.compare_to_constant(scored, _val_threshold(scored))


def per_site_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Metrics per site and split, unknown sites grouped as '(unknown)'."""
    scored = _scores(spark, data_dir).withColumn("site_code", site_key())
    m = metrics.evaluate_predictions(scored, threshold, ["site_code", "split"])
    return m.select("site_code", "split", "n", "tn", "fp", "fn", "tp", "accuracy", "sensitivity", "specificity",
                    "roc_auc")


def site_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the five image statistics predict the acquiring site (a shortcut-learning check).

    A multinomial logistic regression on standardised statistics is fitted on
    train and scored on test.  One row per site: test images, the share
    predicted as that site (recall), plus the overall test accuracy and the
    accuracy of always naming the largest site.  Accuracy far above the
    majority rate means acquisition leaves a visible trace in the images.
    """
    from pyspark.ml.feature import StringIndexer

    meta = metadata(spark, data_dir).withColumn("site_code", site_key()).where(
        ~F.isnan("mean_intensity") & ~F.isnan("std_intensity") & F.col("min_intensity").isNotNull())
    indexer = StringIndexer(inputCol="site_code", outputCol="_site", stringOrderType="alphabetAsc").fit(meta)
    train = meta.where(F.col("split") == "train")
    scaling = model.train_moments(model.column_features(train, model.FIVE_STATS))
    frame = indexer.transform(model.column_features(meta, model.FIVE_STATS, scaling))
    lr = LogisticRegressionFactory.multinomial()
    fitted = lr.fit(frame.where(F.col("split") == "train"))
    test = fitted.transform(frame.where(F.col("split") == "test"))
    hit = (F.col("prediction") == F.col("_site"))
    per = test.groupBy("site_code").agg(F.count("*").alias("n_test"), F.count_if(hit).alias("n_correct"))
    totals = test.agg(F.count("*").alias("n"), F.count_if(hit).alias("k"))
    per = per.crossJoin(F.broadcast(totals))
    top = per.agg(F.max("n_test").alias("top"))
    return per.crossJoin(F.broadcast(top)).select(
        "site_code", "n_test", (F.col("n_correct") / F.col("n_test")).alias("recall"),
        (F.col("k") / F.col("n")).alias("accuracy"), (F.col("top") / F.col("n")).alias("majority_rate"))


class LogisticRegressionFactory:
    """Estimators for the auxiliary models."""

    @staticmethod
    def multinomial():
        from pyspark.ml.classification import LogisticRegression

        return LogisticRegression(featuresCol="features", labelCol="_site", family="multinomial",
                                  regParam=1e-3, maxIter=200)
