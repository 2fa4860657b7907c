"""Exact duplicates, leakage between splits and pixel lookup.

Images are compared by the SHA-1 of their pixel bytes, so the shuffles move
40-character digests, not pixels.  Group-level facts (size, splits, labels)
come from map-side combined aggregates, which stay small even when one hash
(blank images) covers a large share of the rows; member-level rows come from
joining those facts back, which AQE splits when one key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_groups(meta: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per pixel hash shared by two or more images.

    Columns: pixel_sha1, n_images, splits (sorted, distinct), n_labels and,
    with ``with_ids``, image_ids (sorted).
    """
    aggs = [F.count("*").alias("n_images"), F.array_sort(F.collect_set("split")).alias("splits"),
            F.count_distinct("label").alias("n_labels")]
    groups = meta.groupBy("pixel_sha1").agg(*aggs).where(F.col("n_images") > 1)
    if not with_ids:
        return groups
    repeated = groups.select("pixel_sha1")
    ids = meta.select("pixel_sha1", "image_id").join(repeated, "pixel_sha1", "left_semi") \
        .groupBy("pixel_sha1").agg(F.array_sort(F.collect_list("image_id")).alias("image_ids"))
    return groups.join(ids, "pixel_sha1").select("pixel_sha1", "n_images", "image_ids", "splits", "n_labels")


def find_duplicates(meta: DataFrame) -> DataFrame:
    """Duplicate groups with their sorted ids, ordered by size descending then ids."""
    return duplicate_groups(meta).orderBy(F.col("n_images").desc(), "image_ids")


def duplicate_summary(meta: DataFrame) -> DataFrame:
    """One row: groups, images covered, groups spanning splits, groups with conflicting labels."""
    g = duplicate_groups(meta, with_ids=False)
    return g.agg(
        F.count("*").alias("n_groups"),
        F.coalesce(F.sum("n_images"), F.lit(0)).cast("long").alias("n_images"),
        F.count_if(F.size("splits") >= 2).alias("n_cross_split"),
        F.count_if(F.col("n_labels") >= 2).alias("n_label_conflicts"),
    )


def duplicate_members(meta: DataFrame) -> DataFrame:
    """Every image whose hash is shared with another image, with its group size."""
    sizes = meta.groupBy("pixel_sha1").agg(F.count("*").alias("group_size")).where(F.col("group_size") > 1)
    return meta.join(sizes, "pixel_sha1").select("image_id", "split", "label", "pixel_sha1", "group_size")


def duplicate_label_conflicts(meta: DataFrame) -> DataFrame:
    """Images in duplicate groups whose members carry two or more distinct labels."""
    conflicts = meta.groupBy("pixel_sha1").agg(F.count("*").alias("n"),
                                               F.array_sort(F.collect_set("label")).alias("labels")) \
        .where((F.col("n") > 1) & (F.size("labels") >= 2)).drop("n")
    return meta.join(conflicts, "pixel_sha1").select("pixel_sha1", "image_id", "split", "label", "labels")


def cross_split_duplicates(meta: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Duplicate groups spanning two or more splits, lists joined by commas."""
    g = groups if groups is not None else duplicate_groups(meta)
    return g.where(F.size("splits") >= 2).select(
        "pixel_sha1", F.array_join("image_ids", ",").alias("image_ids"), F.array_join("splits", ",").alias("splits"),
        "n_labels")


def duplicates_by_splits(meta: DataFrame) -> DataFrame:
    """Duplicate groups and images per combination of splits."""
    g = duplicate_groups(meta, with_ids=False)
    return g.groupBy(F.array_join("splits", ",").alias("splits")).agg(
        F.count("*").alias("n_groups"), F.sum("n_images").cast("long").alias("n_images"))


def verify_duplicates(meta: DataFrame, records: DataFrame) -> DataFrame:
    """For each cross-split group: are all members identical in shape, dtype and bytes?

    ``count_distinct`` over the pixel bytes is combined map-side, so each task
    ships one copy per distinct variant, not one per member.
    """
    groups = duplicate_groups(meta, with_ids=False).where(F.size("splits") >= 2).select("pixel_sha1")
    members = meta.select("record_id", "pixel_sha1").join(groups, "pixel_sha1", "left_semi")
    pixels = records.select("record_id", "height", "width", "channels", "dtype", "raw") \
        .join(members, "record_id")
    variants = pixels.groupBy("pixel_sha1").agg(
        F.count_distinct(F.struct("height", "width", "channels", "dtype", "raw")).alias("n_variants"))
    return variants.select("pixel_sha1", (F.col("n_variants") == 1).alias("identical"), "n_variants")


def drop_leaked_rows(meta: DataFrame, train_split: str = "train") -> DataFrame:
    """Images outside ``train_split`` flagged ``leaked`` when their hash occurs in it."""
    ref = meta.where(F.col("split") == train_split).select("pixel_sha1").distinct() \
        .withColumn("leaked", F.lit(True))
    return meta.where(F.col("split") != train_split).join(ref, "pixel_sha1", "left") \
        .withColumn("leaked", F.coalesce(F.col("leaked"), F.lit(False)))


def leakage_counts(meta: DataFrame, train_split: str = "train") -> DataFrame:
    """Per split other than ``train_split``: images kept (hash not in it) and dropped."""
    flagged = drop_leaked_rows(meta, train_split)
    return flagged.groupBy("split").agg(F.count_if(~F.col("leaked")).alias("n_kept"),
                                        F.count_if(F.col("leaked")).alias("n_dropped"))


def kept_rows(meta: DataFrame, split: str = "val", train_split: str = "train") -> DataFrame:
    """Images of ``split`` whose hash never occurs in ``train_split``."""
    ref = meta.where(F.col("split") == train_split).select("pixel_sha1")
    return meta.where(F.col("split") == split).join(ref, "pixel_sha1", "left_anti")


def parse_image_ids(ids: DataFrame, col: str = "image_id") -> DataFrame:
    """Split ids at their last underscore into ``split`` and position ``n``."""
    m = F.regexp_extract(F.col(col), r"^(.*)_([0-9]+)$", 2)
    return ids.select(col, F.regexp_extract(F.col(col), r"^(.*)_([0-9]+)$", 1).alias("split"),
                      F.when(m != "", m.cast("decimal(38,0)")).alias("n")).where(F.col("n").isNotNull())


def lookup_pixels(meta: DataFrame, records: DataFrame, ids: DataFrame) -> DataFrame:
    """Shape, dtype and raw bytes of the requested images; unknown ids give no row."""
    wanted = parse_image_ids(ids.select("image_id").distinct())
    hits = wanted.join(meta.select("split", F.col("split_index").cast("decimal(38,0)").alias("n"), "record_id"),
                       ["split", "n"]).select("image_id", "record_id")
    pixels = records.select("record_id", "height", "width", "channels", "dtype", "raw")
    found = hits.join(pixels, "record_id").dropDuplicates(["image_id"])
    return found.select("image_id", "height", "width", "channels", "dtype", "raw")


def patient_leakage_audit(meta: DataFrame) -> DataFrame:
    """Patients whose images lie in two or more splits, with the sorted splits and image count."""
    per = meta.where(F.col("patient_ref").isNotNull()).groupBy("patient_ref").agg(
        F.array_sort(F.collect_set("split")).alias("splits"), F.count("*").alias("n_images"))
    return per.where(F.size("splits") >= 2)
