"""Per-site and per-patient views: grouped splits, site-standardised profiles, balanced samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.components import smallest_reachable
from pixaudit.functions.numeric import is_missing, nan_to_null
from pixaudit.operators.feed import UNKNOWN_SITE

SPLIT_SHARES = (("train", 0.8), ("val", 0.1), ("test", 0.1))


def unit_hash(*cols, seed: int = 0) -> F.Column:
    """A uniform value in [0, 1) that depends only on the given columns and seed."""
    h = F.xxhash64(F.lit(seed), *cols).cast("double")
    return h / F.lit(2.0 ** 64) + F.lit(0.5)


def split_by_share(u: F.Column, shares=SPLIT_SHARES) -> F.Column:
    """The split whose share of [0, 1) holds ``u``."""
    expr, edge = F, 0.0
    for name, share in shares[:-1]:
        edge += share
        expr = expr.when(u < edge, F.lit(name))
    return expr.otherwise(F.lit(shares[-1][0]))


def patient_grouped_split(meta: DataFrame, shares=SPLIT_SHARES, seed: int = 0) -> DataFrame:
    """A new split per image that keeps each patient in one split.

    The split is a function of the group key alone (the patient, or the image
    itself when the patient is unknown), so reruns and added rows never move
    a group, and no shuffle is needed.
    """
    key = F.coalesce(F.concat(F.lit("p:"), F.col("patient_ref")), F.concat(F.lit("r:"), F.col("record_id")))
    return meta.select("record_id", "patient_ref", split_by_share(unit_hash(key, seed=seed), shares).alias("new_split"))


def leakage_safe_split(meta: DataFrame, shares=SPLIT_SHARES, seed: int = 0) -> DataFrame:
    """A new split per image that keeps patients, identical images and any chain of the two together.

    Every image is linked to the first image of its patient and to the first
    with its pixels; what hangs together over these links is a group, named by
    its smallest ``record_id``, and the split is a function of that name.
    """
    links = None
    for key in ("patient_ref", "pixel_sha1"):
        first = meta.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("record_id").alias("b"), F.count("*").alias("n"))
        found = meta.join(first.where("n > 1"), key).select(F.col("record_id").alias("a"), "b")
        links = found if links is None else links.unionByName(found)
    grouped = meta.select("record_id").join(smallest_reachable(links).withColumnRenamed("node", "record_id"), "record_id", "left") \
        .select("record_id", F.coalesce("root", "record_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select(
        "record_id", "group_id", "group_size", split_by_share(unit_hash(F.col("group_id"), seed=seed), shares).alias("new_split"))


def site_key(col: str = "site_code") -> F.Column:
    """Site code with NULL as ``(unknown)``."""
    return F.coalesce(F.col(col), F.lit(UNKNOWN_SITE))


def site_standardised_profile(meta: DataFrame) -> DataFrame:
    """Brightness and contrast as z-scores within each site (population moments, NaN left out)."""
    m = meta.withColumn("site_code", site_key())
    stats = m.groupBy("site_code").agg(
        F.avg(nan_to_null("mean_intensity")).alias("mm"), F.stddev_pop(nan_to_null("mean_intensity")).alias("sm"),
        F.avg(nan_to_null("std_intensity")).alias("ms"), F.stddev_pop(nan_to_null("std_intensity")).alias("ss"))

    def z(x: str, mu: str, sd: str):
        return F.when(~is_missing(x) & (F.col(sd) != 0), (F.col(x) - F.col(mu)) / F.col(sd))

    return m.join(stats, "site_code").select("image_id", "site_code", z("mean_intensity", "mm", "sm")
                                             .alias("z_mean_site"), z("std_intensity", "ms", "ss")
                                             .alias("z_std_site"))


def class_balanced_sample(meta: DataFrame, seed: int = 0, split: str = "train") -> DataFrame:
    """Train images sampled so each site contributes both classes in equal expected numbers.

    Per site, each image of class c is kept with probability m / n_c, m the
    site's smaller class count, using a hash of (seed, record_id): the draw is
    independent per image and reproducible.
    """
    m = meta.where((F.col("split") == split) & F.col("label").isin(0, 1)).withColumn("site_code", site_key())
    counts = m.groupBy("site_code").agg(F.count_if(F.col("label") == 0).alias("n0"),
                                        F.count_if(F.col("label") == 1).alias("n1"))
    j = m.join(counts, "site_code")
    keep_p = F.least("n0", "n1") / F.when(F.col("label") == 0, F.col("n0")).otherwise(F.col("n1"))
    return j.where(unit_hash(F.col("record_id"), seed=seed) < keep_p).select("record_id", "site_code", "label")
