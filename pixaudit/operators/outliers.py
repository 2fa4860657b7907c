"""Robust outlier scores, flags, ranks and exemplars.

Global medians are exact two-pass quantiles (:mod:`pixaudit.functions.quantiles`)
brought back as scalars and applied as literals.  Ranks within a reason use the range-partitioned
numbering of :mod:`pixaudit.functions.positions`, so a reason that flags many
images is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixaudit.functions.numeric import is_missing, nan_to_null, round_half_away
from pixaudit.functions.quantiles import exact_medians
from pixaudit.functions.positions import rank_within

MAD_SCALE = 1.4826  # makes the median absolute deviation consistent with the SD of a normal law
Z_LIMIT = 3.5
# Outlier reasons in report order: name, scored column, direction.
REASONS = [("very dark", "z_mean", -1), ("very bright", "z_mean", 1), ("very low contrast", "z_std", -1),
           ("very high contrast", "z_std", 1)]
REASON_ORDER = [r[0] for r in REASONS]


def robust_zscores(meta: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Metadata rows plus ``z_mean`` and ``z_std``: ``(x - median) / (1.4826 * MAD)``.

    NaN values are left out of the medians; z is NULL when the MAD is 0 or x
    is NULL or NaN.  The medians are exact two-pass quantiles, or with
    ``approx_accuracy`` sketch medians (rank error at most n / accuracy).  The
    four medians are scalars, applied as literals.
    """
    med_mean, med_std = _median_values(meta, ["mean_intensity", "std_intensity"], approx_accuracy)
    devs = meta.select(F.abs(nan_to_null("mean_intensity") - F.lit(med_mean).cast("double")).alias("dev_mean"),
                       F.abs(nan_to_null("std_intensity") - F.lit(med_std).cast("double")).alias("dev_std"))
    mad_mean, mad_std = _median_values(devs, ["dev_mean", "dev_std"], approx_accuracy)

    def z(x: str, med, mad):
        if med is None or mad is None or mad == 0:
            return F.lit(None).cast("double")
        return F.when(~is_missing(x), (F.col(x) - F.lit(med)) / F.lit(MAD_SCALE * mad))

    return meta.withColumn("z_mean", z("mean_intensity", med_mean, mad_mean)) \
        .withColumn("z_std", z("std_intensity", med_std, mad_std))


def _median_values(df: DataFrame, cols: list[str], approx_accuracy: int | None) -> list[float | None]:
    """Medians of columns as Python floats, exact unless ``approx_accuracy`` is given."""
    if approx_accuracy:
        row = df.agg(*[F.percentile_approx(nan_to_null(c), 0.5, approx_accuracy) for c in cols]).first()
        return list(row)
    found = exact_medians(df, cols)
    return [found[c] for c in cols]


def flag_outliers(scored: DataFrame, limit: float = Z_LIMIT) -> DataFrame:
    """One row per (image, reason) with ``robust_z``; an image can match two reasons."""
    cases = F.array(*[
        F.struct(F.lit(name).alias("reason"), F.col(col).alias("robust_z"),
                 (F.col(col) * F.lit(sign) > F.lit(limit)).alias("hit"))
        for name, col, sign in REASONS])
    return scored.select("*", F.inline(F.filter(cases, lambda c: F.coalesce(c["hit"], F.lit(False))))).drop("hit")


def unusual_images(meta: DataFrame, limit: float = Z_LIMIT) -> DataFrame:
    """Flagged images ranked within each reason by |z| descending, then image id.

    ``robust_z`` is rounded to 2 decimals and the intensities to 1; ranks use
    the unrounded z.  Ordered by reason, then rank.
    """
    flags = flag_outliers(robust_zscores(meta), limit).withColumn("_neg_abs_z", -F.abs(F.col("robust_z")))
    ranked = rank_within(flags, "reason", ["_neg_abs_z", "image_id"], "_rank")
    return ranked.select(
        "reason", "image_id", "split", "split_index", "label_name",
        round_half_away("mean_intensity", 1).alias("mean_intensity"),
        round_half_away("std_intensity", 1).alias("std_intensity"),
        "min_intensity", "max_intensity", "pixel_sha1",
        round_half_away("robust_z", 2).alias("robust_z"),
        (F.col("_rank") + 1).cast("long").alias("rank_in_reason"),
    ).orderBy("reason", "rank_in_reason")


def outlier_exemplars(unusual: DataFrame, k: int = 4) -> DataFrame:
    """Up to ``k`` picks per reason, never repeating pixels across reasons.

    Reasons are walked in report order; within one, rows are taken by rank,
    skipping hashes already picked for this or an earlier reason.  Each step
    is a top-k over the reason's rows, and the picked set (at most 4k rows)
    is broadcast to the next step.
    """
    flagged = unusual.groupBy("reason").agg(F.count("*").alias("n_flagged"))
    picked = None
    for reason in REASON_ORDER:
        rows = unusual.where(F.col("reason") == reason)
        if picked is not None:
            rows = rows.join(F.broadcast(picked.select("pixel_sha1")), "pixel_sha1", "left_anti")
        first = rows.groupBy("pixel_sha1").agg(F.min_by(F.struct("rank_in_reason", "image_id"),
                                                        "rank_in_reason").alias("b"))
        top = first.select("pixel_sha1", F.col("b.rank_in_reason").alias("rank_in_reason"),
                           F.col("b.image_id").alias("image_id")).orderBy("rank_in_reason").limit(k) \
            .withColumn("reason", F.lit(reason))
        picked = top if picked is None else picked.unionByName(top)
    if picked is None:
        raise ValueError("no reasons")
    w = Window.partitionBy("reason").orderBy("rank_in_reason")
    return picked.join(F.broadcast(flagged), "reason").select(
        "reason", F.row_number().over(w).cast("long").alias("pick"), "image_id", "rank_in_reason",
        "pixel_sha1", "n_flagged")


def typical_images(meta: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` images nearest (L1) the median brightness and contrast."""
    mm, ms = _median_values(meta, ["mean_intensity", "std_intensity"], None)
    dist = F.abs(nan_to_null("mean_intensity") - F.lit(mm).cast("double")) \
        + F.abs(nan_to_null("std_intensity") - F.lit(ms).cast("double"))
    near = meta.withColumn("distance", dist).where(F.col("distance").isNotNull()) \
        .orderBy("distance", "image_id").limit(k)
    w = Window.orderBy("distance", "image_id")
    return near.select(F.row_number().over(w).cast("long").alias("rank"), "image_id", "split", "split_index",
                       "label_name", "mean_intensity", "std_intensity", "distance")


def outlier_rate(unusual: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct flagged images, all images, and the flagged share (unrounded)."""
    flagged = unusual.agg(F.count_distinct("image_id").alias("n_flagged"))
    total = meta.agg(F.count("*").alias("n_images"))
    return flagged.crossJoin(total).select("n_flagged", "n_images",
                                           F.try_divide(F.col("n_flagged").cast("double"), F.col("n_images"))
                                           .alias("share"))


def outlier_crosstab(unusual: DataFrame, classes: tuple[str, ...] = ("normal", "pneumonia", "unknown")) -> DataFrame:
    """Flags per reason and class name, zero-filled."""
    tab = unusual.groupBy("reason").pivot("label_name", list(classes)).count()
    return tab.select("reason", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in classes])


def approx_robust_zscores(meta: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Robust z-scores from sketch medians (rank error at most n / ``accuracy``)."""
    return robust_zscores(meta, approx_accuracy=accuracy).select("image_id", "z_mean", "z_std")
