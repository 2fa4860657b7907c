"""Binary-classifier metrics over a ``(group…, label, score)`` DataFrame.

Nothing here depends on the model: the metrics take any scored rows.  Scores
are first reduced to one row per (group, distinct score); running counts over
those rows use the range-partitioned totals of
:mod:`pixaudit.functions.positions`, so no step needs one task per group.
Positive means ``score >= threshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.numeric import is_missing, ratio, round_half_away
from pixaudit.functions.positions import rank_within, running_totals

GROUP = ["split"]
METRIC_COLUMNS = ["n", "accuracy", "sensitivity", "specificity", "balanced_accuracy", "roc_auc",
                  "tn", "fp", "fn", "tp"]


def heuristic_scores(meta: DataFrame) -> DataFrame:
    """A model-free score per image: lower contrast scores higher.

    ``score = (100 - min(100, floor(std_intensity))) / 100`` for images with
    label 0 or 1 and a non-NaN SD.  It has many ties, which exercises every
    tie rule of the metrics.
    """
    eligible = meta.where(F.col("label").isin(0, 1) & ~is_missing("std_intensity"))
    score = (F.lit(100) - F.least(F.lit(100), F.floor("std_intensity"))).cast("double") / F.lit(100.0)
    return eligible.select("image_id", "split", "label", "site_code", score.alias("score"))


def score_counts(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Positives and negatives per (group, distinct score), with group totals; groups need both classes."""
    group = group or GROUP
    counts = scored.where(F.col("label").isin(0, 1)).groupBy(*group, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")) \
        .where((F.col("P") > 0) & (F.col("N") > 0))
    return counts.join(totals, group)


def _cumulative(scored: DataFrame, group: list[str]) -> DataFrame:
    """Per distinct score: counts at and above it (``cum_pos``, ``cum_neg``)."""
    return running_totals(score_counts(scored, group), group, "score", ["pos", "neg"], descending=True)


def roc_auc(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve per group; tied pairs count one half."""
    group = group or GROUP
    cum = _cumulative(scored, group)
    # Products of counts exceed a long from some billions of rows per class on.
    wins = F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") + F.col("pos") * F.lit(0.5))
    return cum.groupBy(*group).agg(F.first("P").alias("n_pos"), F.first("N").alias("n_neg"),
                                   F.sum(wins).alias("_w")) \
        .select(*group, "n_pos", "n_neg", (F.col("_w") / F.col("n_pos") / F.col("n_neg")).alias("auc"))


def roc_curve(scored: DataFrame, group: list[str] | None = None, drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group from +infinity down through each distinct score.

    With ``drop_intermediate``, an interior finite point is dropped when its
    step in (fp, tp) equals the next step; the first and last finite points
    stay.  ``point`` numbers the kept points from 0 at infinity.
    """
    group = group or GROUP
    cum = rank_within(_cumulative(scored, group).withColumn("_neg_score", -F.col("score")), group,
                      ["_neg_score"], "_i")
    if drop_intermediate:
        nxt = cum.select(*group, (F.col("_i") - 1).alias("_i"), F.col("pos").alias("_npos"),
                         F.col("neg").alias("_nneg"))
        cum = cum.join(nxt, [*group, "_i"], "left")
        collinear = (F.col("_i") > 0) & F.col("_npos").isNotNull() & (F.col("pos") == F.col("_npos")) \
            & (F.col("neg") == F.col("_nneg"))
        cum = cum.where(~collinear)
    finite = cum.select(*group, "_neg_score", F.col("score").alias("threshold"),
                        (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    numbered = rank_within(finite, group, ["_neg_score"], "_p").select(
        *group, (F.col("_p") + 1).alias("point"), "threshold", "fpr", "tpr")
    start = cum.select(*group).distinct().select(*group, F.lit(0).cast("long").alias("point"),
                                                 F.lit(float("inf")).alias("threshold"),
                                                 F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(numbered)


def youden_threshold(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Observed threshold maximising TPR - FPR per group (highest on ties), with sensitivity and specificity.

    J is compared as the exact integer ``tp * N - fp * P``.
    """
    group = group or GROUP
    cum = _cumulative(scored, group)
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    j = whole("cum_pos") * whole("N") - whole("cum_neg") * whole("P")
    best = cum.groupBy(*group).agg(F.max_by(F.struct("score", "cum_pos", "cum_neg", "P", "N"),
                                            F.struct(j, F.col("score"))).alias("b"))
    return best.select(*group, F.col("b.score").alias("threshold"),
                       (F.col("b.cum_pos") / F.col("b.P")).alias("sensitivity"),
                       (F.lit(1.0) - F.col("b.cum_neg") / F.col("b.N")).alias("specificity"))


def confusion_counts(scored: DataFrame, threshold, group: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp and n per group at ``threshold`` (a number or a column)."""
    group = group or GROUP
    t = threshold if isinstance(threshold, F.Column) else F.lit(float(threshold))
    pred = F.col("score") >= t
    y = F.col("label")
    return scored.where(y.isin(0, 1)).groupBy(*group).agg(
        F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 1) & ~pred).alias("fn"), F.count_if((y == 1) & pred).alias("tp")) \
        .withColumn("n", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"))


def evaluate_predictions(scored: DataFrame, threshold=0.5, group: list[str] | None = None) -> DataFrame:
    """Confusion counts and accuracy, sensitivity, specificity, balanced accuracy and AUC per group."""
    group = group or GROUP
    c = confusion_counts(scored, threshold, group)
    auc = roc_auc(scored, group).select(*group, F.col("auc").alias("roc_auc"))
    sens = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    spec = ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    out = c.join(auc, group, "left").select(
        *group, "n", ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        sens.alias("sensitivity"), spec.alias("specificity"), ((sens + spec) / 2).alias("balanced_accuracy"),
        "roc_auc", "tn", "fp", "fn", "tp")
    return out


def calibration_by_group(scored: DataFrame, group: str, bins: int = 10) -> DataFrame:
    """Predicted and observed rate per group and score bin; the bins hold equal shares of all rows.

    A row's bin follows from how many rows score strictly lower, so equal
    scores share a bin.
    """
    counts = scored.groupBy(group, "score").agg(F.count("*").alias("n"), F.sum("label").alias("pos"))
    per_score = counts.groupBy("score").agg(F.sum("n").alias("all")).withColumn("_one", F.lit(0))
    ranked = running_totals(per_score, "_one", "score", ["all"], descending=False)
    total = F.broadcast(counts.agg(F.sum("n").alias("total")))
    low = (F.col("cum_all") - F.col("all")) * bins
    binned = ranked.crossJoin(total).select("score", (1 + (low - low % F.col("total")) / F.col("total")).cast("long").alias("decile"))
    return counts.join(binned, "score").groupBy(group, "decile").agg(
        F.sum("n").alias("n"), (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("predicted_rate"),
        (F.sum("pos") / F.sum("n")).alias("observed_rate"))


def confusion_matrix(scored: DataFrame, threshold=0.5, group: list[str] | None = None) -> DataFrame:
    """Four rows per group (actual x predicted), zero cells included, with the share of the actual class."""
    group = group or GROUP
    c = confusion_counts(scored, threshold, group)
    cells = F.array(*[F.struct(F.lit(a).cast("long").alias("actual"), F.lit(p).cast("long").alias("predicted"),
                               F.col(name).alias("n"), F.col(total).alias("_class"))
                      for a, p, name, total in [(0, 0, "tn", "_neg"), (0, 1, "fp", "_neg"),
                                                (1, 0, "fn", "_pos"), (1, 1, "tp", "_pos")]])
    c = c.withColumn("_neg", F.col("tn") + F.col("fp")).withColumn("_pos", F.col("fn") + F.col("tp"))
    long = c.select(*group, F.inline(cells))
    return long.select(*group, "actual", "predicted", "n", ratio(F.col("n"), F.col("_class")).alias("share"))


def operating_point(curve: DataFrame, threshold, group: list[str] | None = None) -> DataFrame:
    """Per group, the ROC point whose threshold is nearest ``threshold`` (the larger on ties)."""
    group = group or GROUP
    t = threshold if isinstance(threshold, F.Column) else F.lit(float(threshold))
    dist = F.abs(F.col("threshold") - t)
    best = curve.groupBy(*group).agg(F.min_by(F.struct("threshold", "fpr", "tpr"),
                                              F.struct(dist, -F.col("threshold"))).alias("b"))
    return best.select(*group, "b.threshold", "b.fpr", "b.tpr")


def compare_to_constant(scored: DataFrame, threshold: float, eval_split: str = "test",
                        tune_split: str = "val") -> DataFrame:
    """Metrics on the evaluation split, an always-positive predictor there, and the tuning split."""
    rows = []
    for name, split, frame, t in [
        (eval_split, eval_split, scored, threshold),
        (f"{eval_split} (always pneumonia)", eval_split, scored.withColumn("score", F.lit(1.0)), 0.5),
        (tune_split, tune_split, scored, threshold),
    ]:
        part = frame.where(F.col("split") == split)
        m = evaluate_predictions(part, t).select(F.lit(name).alias("name"), F.lit(float(t)).alias("threshold"),
                                                 *METRIC_COLUMNS)
        rows.append(m)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def format_metrics(metrics: DataFrame, c_value: float | None, digits: int = 4,
                   name_col: str = "split") -> DataFrame:
    """Metric rows as CSV-ready text: 4 decimals half away from zero, NULL as empty, counts as integers."""
    def fixed(col: str):
        return F.when(F.col(col).isNotNull(), F.format_string(f"%.{digits}f", round_half_away(col, digits))).otherwise("")

    def count(col: str):
        return F.coalesce(F.col(col).cast("string"), F.lit(""))

    c_text = F.when(F.col("_c").isNull(), F.lit("")).otherwise(F.format_string(f"%.{digits}f", F.col("_c")))
    return metrics.withColumn("_c", F.col("C") if "C" in metrics.columns else F.lit(c_value).cast("double")) \
        .select(F.col(name_col).alias("split"), c_text.alias("C"), fixed("threshold").alias("threshold"),
                count("n").alias("n"), *[fixed(c).alias(c) for c in ["accuracy", "sensitivity", "specificity",
                                                                     "balanced_accuracy", "roc_auc"]],
                *[count(c).alias(c) for c in ["tn", "fp", "fn", "tp"]])
