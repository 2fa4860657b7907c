"""Class counts and class comparisons over the image metadata.

All of these aggregate the narrow metadata table: partial aggregation on the
map side, one shuffle of per-group buffers, no pixel column read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixaudit.functions.labels import CLASS_ORDER, SPLIT_ORDER, category_ordinal
from pixaudit.functions.numeric import is_missing, round_half_away
from pixaudit.functions.quantiles import exact_quantiles

# The five per-image statistics compared between classes, in report order.
INTENSITY_STATISTICS = ["mean_intensity", "std_intensity", "median_intensity", "min_intensity",
                        "max_intensity"]
# The two statistics whose class difference is measured as an effect size.
EFFECT_STATISTICS = ["mean_intensity", "std_intensity"]


def class_counts(meta: DataFrame) -> DataFrame:
    """Images per split and class name."""
    return meta.groupBy("split", "label_name").agg(F.count("*").alias("n"))


def split_summary(meta: DataFrame, positive: int = 1, negative: int = 0) -> DataFrame:
    """Per split and over all images: total, class counts and percent positive.

    Splits in the order train, val, test, others, then the ``all`` row; the
    ``ordinal`` column states that order.  Empty input gives no rows.
    """
    agg = meta.rollup("split").agg(
        F.grouping("split").alias("_total"),
        F.count("*").alias("total_images"),
        F.count_if(F.col("label") == negative).alias("normal_images"),
        F.count_if(F.col("label") == positive).alias("pneumonia_images"),
    ).where(F.col("total_images") > 0)
    ordinal = F.when(F.col("_total") == 1, F.lit(5)).otherwise(
        F.least(category_ordinal("split", SPLIT_ORDER), F.lit(4)))
    return agg.select(
        ordinal.cast("long").alias("ordinal"),
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        "total_images", "normal_images", "pneumonia_images",
        round_half_away(F.lit(100.0) * F.col("pneumonia_images") / F.col("total_images"), 2)
        .alias("pct_pneumonia"),
    ).orderBy("ordinal", "split")


def long_statistics(meta: DataFrame, statistics: list[str], keys: list[str]) -> DataFrame:
    """``(keys…, statistic, value)`` rows, statistics cast to double, NULL and NaN dropped."""
    cols = [F.col(s).cast("double").alias(s) for s in statistics]
    wide = meta.select(*keys, *cols)
    long = wide.unpivot(keys, statistics, "statistic", "value")
    return long.where(~is_missing("value"))


def intensity_by_class(meta: DataFrame, statistics: list[str] | None = None, digits: int | None = 2) -> DataFrame:
    """Count, mean, sample SD and exact quartiles of each statistic per class."""
    statistics = statistics or INTENSITY_STATISTICS
    long = long_statistics(meta, statistics, ["label_name"]).withColumnRenamed("label_name", "class")
    moments = long.groupBy("statistic", "class").agg(
        F.count("*").alias("n_images"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["statistic", "class"]).drop("n")
    agg = moments.join(quart, ["statistic", "class"])
    values = {"mean": F.col("mean"), "sd": F.col("sd"), "q1": F.col("q0"), "median": F.col("q1"),
              "q3": F.col("q2")}
    rnd = (lambda c: round_half_away(c, digits)) if digits is not None else (lambda c: c)
    return agg.select("statistic", "class", "n_images", *[rnd(v).alias(k) for k, v in values.items()]) \
        .orderBy(category_ordinal("statistic", statistics), category_ordinal("class", CLASS_ORDER), "class")


def approx_intensity_quantiles(meta: DataFrame, statistics: list[str] | None = None,
                               accuracy: int = 10_000) -> DataFrame:
    """As :func:`intensity_by_class` unrounded, with sketch quartiles.

    ``percentile_approx`` with ``accuracy`` 10,000 has rank error at most
    n / 10,000, well inside 1% of the group size, in bounded memory per group.
    """
    statistics = statistics or INTENSITY_STATISTICS
    long = long_statistics(meta, statistics, ["label_name"]).withColumnRenamed("label_name", "class")
    agg = long.groupBy("statistic", "class").agg(
        F.count("*").alias("n_images"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select("statistic", "class", "n_images", "mean", "sd", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def class_moments(meta: DataFrame, statistics: list[str] | None = None) -> DataFrame:
    """Count, mean and sample variance per (split, statistic, label), and pooled as split ``all``."""
    long = long_statistics(meta, statistics or EFFECT_STATISTICS, ["split", "label"])
    agg = long.groupingSets([["split", "statistic", "label"], ["statistic", "label"]], "split", "statistic", "label") \
        .agg(F.grouping("split").alias("_pooled"), F.count("*").alias("n"), F.avg("value").alias("m"),
             F.var_samp("value").alias("v"))
    return agg.select(F.when(F.col("_pooled") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
                      "statistic", "label", "n", "m", "v")


def intensity_effect_size(meta: DataFrame, statistics: list[str] | None = None, digits: int = 2) -> DataFrame:
    """Class means, their difference and Cohen's d (pooled sample SD) per split and overall."""
    statistics = statistics or EFFECT_STATISTICS
    moments = class_moments(meta, statistics)
    neg = moments.where(F.col("label") == 0).select("split", "statistic", F.col("n").alias("n0"),
                                                   F.col("m").alias("m0"), F.col("v").alias("v0"))
    pos = moments.where(F.col("label") == 1).select("split", "statistic", F.col("n").alias("n1"),
                                                   F.col("m").alias("m1"), F.col("v").alias("v1"))
    paired = neg.join(pos, ["split", "statistic"], "inner")
    pooled = F.try_divide((F.col("n0") - 1) * F.col("v0") + (F.col("n1") - 1) * F.col("v1"),
                          (F.col("n0") + F.col("n1") - 2).cast("double"))
    diff = F.col("m1") - F.col("m0")
    d = F.when(pooled > 0, diff / F.sqrt(pooled))
    split_rank = F.when(F.col("split") == "all", F.lit(len(SPLIT_ORDER) + 2)).otherwise(
        category_ordinal("split", SPLIT_ORDER))
    return paired.select(
        "statistic", "split", round_half_away("m0", digits).alias("normal_mean"),
        round_half_away("m1", digits).alias("pneumonia_mean"), round_half_away(diff, digits).alias("diff"),
        round_half_away(d, digits).alias("cohens_d"),
    ).orderBy(category_ordinal("statistic", statistics), split_rank, "split")


def class_histogram(meta: DataFrame, column: str = "std_intensity", bins: int = 39) -> DataFrame:
    """Density histogram per class over shared equal-width bins, with class size and median.

    Edges run from the global minimum to the maximum; the maximum falls in the
    last bin, and a constant column puts everything in bin 1.  Empty bins are
    included with density 0.
    """
    values = meta.select(F.col("label_name").alias("class"), F.col(column).cast("double").alias("x")) \
        .where(~is_missing("x"))
    bounds = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins).otherwise(F.lit(1.0))
    bounds = bounds.select("lo", "hi", width.alias("width"))
    binned = values.crossJoin(F.broadcast(bounds)).select(
        "class",
        F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)))
        .otherwise(F.lit(1)).cast("long").alias("bin"), "x")
    per_class = exact_quantiles(values, "x", [0.5], ["class"]).withColumnRenamed("q0", "median")
    counts = binned.groupBy("class", "bin").agg(F.count("*").alias("k"))
    grid = per_class.crossJoin(F.broadcast(bounds)).crossJoin(
        values.sparkSession.range(1, bins + 1).withColumnRenamed("id", "bin"))
    out = grid.join(counts, ["class", "bin"], "left")
    return out.select(
        "class", "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        (F.coalesce(F.col("k"), F.lit(0)) / (F.col("n") * F.col("width"))).alias("density"),
        "n", "median",
    )


def saturation_summary(meta: DataFrame) -> DataFrame:
    """Per split: images touching black or white, and mean shares of such pixels."""
    return meta.groupBy("split").agg(
        F.count("*").alias("n_images"),
        F.count_if(F.col("frac_black") > 0).alias("n_any_black"),
        F.count_if(F.coalesce(F.col("frac_white") > 0, F.lit(False))).alias("n_any_white"),
        F.avg(F.when(~F.isnan("frac_black"), F.col("frac_black"))).alias("avg_frac_black"),
        F.avg(F.when(~F.isnan("frac_white"), F.col("frac_white"))).alias("avg_frac_white"),
    )


def geometry_mix_by_source(meta: DataFrame, height: int = 28, width: int = 28, channels: int = 1,
                           dtype: str = "uint8") -> DataFrame:
    """Image shapes and dtypes per source archive, flagging those off the expected geometry."""
    agg = meta.groupBy("source_file", "height", "width", "channels", "dtype").agg(F.count("*").alias("n_images"))
    expected = ((F.col("height") == height) & (F.col("width") == width) & (F.col("channels") == channels)
                & (F.col("dtype") == dtype))
    return agg.withColumn("expected", F.coalesce(expected, F.lit(False)))


def metadata_preview(meta: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by split, then position; ``row_number`` states the order."""
    top = meta.orderBy("split", "split_index").limit(n)
    w = Window.orderBy("split", "split_index")
    return top.select(F.row_number().over(w).cast("long").alias("row_number"), "image_id", "split",
                      "split_index", "label_name", "mean_intensity", "std_intensity")
