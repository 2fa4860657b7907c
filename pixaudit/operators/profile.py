"""Per-image profile: the image metadata table.

``profile_records`` decodes and hashes every row in one narrow projection and
drops the pixel bytes, so every later shuffle (deduplication, ranking, the
reports) moves a few hundred bytes per image instead of the pixels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.labels import image_id, label_name
from pixaudit.functions.pixels import pixel_profile, restore_nan
from pixaudit.functions.positions import rank_within

# Columns of the image metadata table, in order.
METADATA_COLUMNS = [
    "image_id", "split", "split_index", "label", "label_name", "width", "height", "channels", "dtype",
    "mean_intensity", "std_intensity", "min_intensity", "max_intensity", "median_intensity",
    "frac_black", "frac_white", "pixel_sha1", "source_file",
]

# Extra columns of decoded records that ride along with the metadata.
RECORD_CONTEXT = ["site_code", "device_id", "patient_ref", "acquired_at"]


def profile_records(records: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Statistics and SHA-1 of every record row; the pixel bytes are dropped.

    Keeps every input row (repeats included) and every non-pixel column.
    """
    prof = F.col("_p")
    keep = [c for c in records.columns if c != raw_col]
    return (
        records.select(*keep, F.sha1(F.col(raw_col)).alias("pixel_sha1"),
                       pixel_profile(raw_col, "dtype").alias("_p"))
        .select(
            *keep, "pixel_sha1",
            restore_nan(prof["mean"], prof["has_nan"]).alias("mean_intensity"),
            restore_nan(prof["std"], prof["has_nan"]).alias("std_intensity"),
            prof["min"].alias("min_intensity"),
            prof["max"].alias("max_intensity"),
            restore_nan(prof["median"], prof["has_nan"]).alias("median_intensity"),
            prof["frac_black"].alias("frac_black"),
            prof["frac_white"].alias("frac_white"),
        )
    )


def build_metadata(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The image metadata table: one row per ``record_id``.

    Whole-row repeats (same ``record_id``) count once.  ``split_index`` and
    ``image_id`` come from each image's 0-based rank in its split, ordered by
    source file, position in the archive and record id, so ids stay unique
    across archives.  ``keep`` names extra record columns to carry along.
    """
    return number_images(profile_records(records), keep)


def number_images(profiled: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The image metadata table from profiled records (:func:`profile_records`)."""
    extra = [c for c in (keep if keep is not None else RECORD_CONTEXT) if c in profiled.columns]
    profiled = profiled.dropDuplicates(["record_id"])
    ranked = rank_within(profiled.withColumnRenamed("split_index", "archive_index"), "split",
                         ["source_file", "archive_index", "record_id"], "split_index")
    return ranked.select(
        image_id("split", "split_index").alias("image_id"),
        "split", "split_index", "label", label_name("label").alias("label_name"),
        "width", "height", "channels", "dtype",
        "mean_intensity", "std_intensity", "min_intensity", "max_intensity", "median_intensity",
        "frac_black", "frac_white", "pixel_sha1", "source_file", "record_id", *extra,
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``record_id`` (rows repeated whole are copies)."""
    return records.dropDuplicates(["record_id"])
