"""Audit jobs over the decoded image table.

Each job takes a SparkSession and the folder holding the stored tables, reads
what it needs and returns the result DataFrame.  They share the stored image
metadata (:func:`pixaudit.plans.inputs.metadata`), so the pixels are decoded
once per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.operators import checks, compare, duplicates, outliers
from pixaudit.plans.inputs import metadata, records

METADATA_OUTPUT = ["image_id", "split", "split_index", "label", "label_name", "width", "height", "channels",
                   "dtype", "mean_intensity", "std_intensity", "min_intensity", "max_intensity",
                   "median_intensity", "frac_black", "frac_white", "pixel_sha1", "source_file", "record_id"]


def build_image_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image metadata table: 18 profile columns plus record_id, one row per record."""
    return metadata(spark, data_dir).select(*METADATA_OUTPUT)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per split and class name."""
    return compare.class_counts(metadata(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and overall: totals, class counts and percent pneumonia."""
    return compare.split_summary(metadata(spark, data_dir))


def intensity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample SD and quartiles of five intensity statistics per class."""
    return compare.intensity_by_class(metadata(spark, data_dir))


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """As intensity_by_class, unrounded, with bounded-error sketch quartiles."""
    return compare.approx_intensity_quantiles(metadata(spark, data_dir))


def class_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample variance per split, statistic and label, and pooled."""
    return compare.class_moments(metadata(spark, data_dir))


def intensity_effect_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class means, difference and Cohen's d per split and overall."""
    return compare.intensity_effect_size(metadata(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str, column: str = "std_intensity") -> DataFrame:
    """Per-class density histogram of one statistic over 39 shared bins."""
    return compare.class_histogram(metadata(spark, data_dir), column)


def saturation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: images touching black or white and mean shares of such pixels."""
    return compare.saturation_summary(metadata(spark, data_dir))


def geometry_mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes and dtypes per source archive against the expected 28x28x1 uint8."""
    return compare.geometry_mix_by_source(metadata(spark, data_dir))


def metadata_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n metadata rows by split and position."""
    return compare.metadata_preview(metadata(spark, data_dir), n)


# Checks ------------------------------------------------------------------------------------------------------

def check_split_counts(spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None) -> DataFrame:
    """The split_counts check against the expected images per split."""
    return checks.check_split_counts(metadata(spark, data_dir), expected)


def check_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label_values check."""
    return checks.check_labels(metadata(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required metadata columns absent from the built metadata table."""
    return checks.check_required_columns(build_image_metadata(spark, data_dir))


def metadata_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata for every image_records row, repeats included (they share image_id)."""
    meta = build_image_metadata(spark, data_dir)
    rows = records(spark, data_dir).select("record_id")
    return rows.join(meta, "record_id").select(*METADATA_OUTPUT)


def null_and_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or NaN values per metadata column over every record row, and repeated image ids."""
    return checks.null_and_key_profile(metadata_with_repeats(spark, data_dir))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each value rule of the intensity statistics."""
    return checks.value_rule_counts(metadata(spark, data_dir))


def check_missing_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing_or_invalid check over every record row."""
    return checks.check_missing_invalid(metadata_with_repeats(spark, data_dir)).select("check", "status")


def find_low_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images below the lower Tukey fence of SD intensity, lowest first."""
    return checks.find_low_variance(metadata(spark, data_dir))


def quality_check_suite(spark: SparkSession, data_dir: str, expected: dict[str, int] | None = None,
                        shape: tuple[int, int] = checks.EXPECTED_SHAPE) -> DataFrame:
    """The six data checks over the stored metadata, in order."""
    return checks.quality_check_suite(metadata(spark, data_dir), expected, shape)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether export may run after the suite: FAIL blocks, WARN does not."""
    return checks.quality_gate(quality_check_suite(spark, data_dir))


def enforce_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """record_id values of image_records occurring more than once, with their counts."""
    return checks.repeated_keys(records(spark, data_dir).select("record_id"), "record_id")


# Duplicates and leakage ----------------------------------------------------------------------------------------

def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of byte-identical images."""
    return duplicates.find_duplicates(metadata(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of duplicate groups, covered images, cross-split and conflicting groups."""
    return duplicates.duplicate_summary(metadata(spark, data_dir))


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image whose pixels occur more than once."""
    return duplicates.duplicate_members(metadata(spark, data_dir))


def duplicate_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images in duplicate groups with conflicting labels."""
    return duplicates.duplicate_label_conflicts(metadata(spark, data_dir))


def cross_split_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups spanning splits."""
    return duplicates.cross_split_duplicates(metadata(spark, data_dir))


def duplicates_by_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups and images per combination of splits."""
    return duplicates.duplicates_by_splits(metadata(spark, data_dir))


def verify_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-for-byte confirmation of each cross-split duplicate group."""
    return duplicates.verify_duplicates(metadata(spark, data_dir), records(spark, data_dir))


def drop_leaked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-train split: images kept and dropped for sharing pixels with train."""
    return duplicates.leakage_counts(metadata(spark, data_dir))


def lookup_pixels(spark: SparkSession, data_dir: str, image_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Pixels of selected images by id; by default the outlier exemplars and typical images."""
    meta = metadata(spark, data_dir)
    if image_ids is None:
        unusual = outliers.unusual_images(meta)
        ids = outliers.outlier_exemplars(unusual).select("image_id") \
            .unionByName(outliers.typical_images(meta).select("image_id"))
    elif isinstance(image_ids, DataFrame):
        ids = image_ids
    else:
        ids = spark.createDataFrame([(i,) for i in image_ids], "image_id string")
    return duplicates.lookup_pixels(meta, records(spark, data_dir), ids)


def patient_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose images fall in more than one split."""
    return duplicates.patient_leakage_audit(metadata(spark, data_dir))


# Outliers ------------------------------------------------------------------------------------------------------

def robust_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-scores of mean and SD intensity for every image."""
    return outliers.robust_zscores(metadata(spark, data_dir)).select("image_id", "z_mean", "z_std")


def approx_robust_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust z-scores from bounded-error sketch medians."""
    return outliers.approx_robust_zscores(metadata(spark, data_dir))


def unusual_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images flagged by robust z beyond 3.5, ranked within reason."""
    return outliers.unusual_images(metadata(spark, data_dir))


def outlier_exemplars(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Up to k flagged images per reason, never the same pixels twice."""
    return outliers.outlier_exemplars(outliers.unusual_images(metadata(spark, data_dir)), k)


def typical_images(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The k images nearest the median brightness and contrast."""
    return outliers.typical_images(metadata(spark, data_dir), k)


def outlier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flagged images and their share."""
    meta = metadata(spark, data_dir)
    return outliers.outlier_rate(outliers.unusual_images(meta), meta)


def outlier_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags per reason and class, zero-filled."""
    return outliers.outlier_crosstab(outliers.unusual_images(metadata(spark, data_dir)))


def duplicate_images_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported duplicate_images report: id and split lists joined by commas."""
    g = duplicates.find_duplicates(metadata(spark, data_dir))
    return g.select("pixel_sha1", "n_images", F.array_join("image_ids", ",").alias("image_ids"),
                    F.array_join("splits", ",").alias("splits"), "n_labels")


def near_duplicate_pairs(spark: SparkSession, data_dir: str, d: float = 4.0) -> DataFrame:
    """Pairs of near-copy images (not byte-identical), verified exactly."""
    from pixaudit.operators.near_duplicates import near_duplicate_pairs as pairs

    return pairs(metadata(spark, data_dir), records(spark, data_dir), d)


def near_duplicate_leakage(spark: SparkSession, data_dir: str, d: float = 4.0) -> DataFrame:
    """Near-copy pairs that cross splits, with both images' ids, splits and labels."""
    from pixaudit.operators.near_duplicates import near_duplicate_leakage as leakage
    from pixaudit.operators.near_duplicates import near_duplicate_pairs as pairs

    meta = metadata(spark, data_dir)
    return leakage(pairs(meta, records(spark, data_dir), d), meta)


def label_noise_candidates(spark: SparkSession, data_dir: str, d: float = 4.0) -> DataFrame:
    """Images whose label disagrees with most of their exact and near copies: a relabelling review list."""
    from pixaudit.operators.near_duplicates import label_noise_candidates as candidates
    from pixaudit.operators.near_duplicates import near_duplicate_pairs as pairs

    meta = metadata(spark, data_dir)
    return candidates(pairs(meta, records(spark, data_dir), d), meta)
