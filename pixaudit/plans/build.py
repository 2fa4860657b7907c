"""Pipeline entry points: build, validate, export.

``build_validate_export`` decodes archives, profiles every image, stores the
metadata partitioned by split, runs the six checks, stores the three
validation tables, enforces the image key, and exports the CSV reports only
when no check FAILed.  ``export_reports`` runs the report queries over stored
tables with no gate of its own.  Outputs go to ``out_dir`` (default: a fresh
folder under the checkpoint root).  The tables of a build appear there together
once all are written; :func:`built_tables` reads those of the last build.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.operators import archives as A
from pixaudit.operators import checks, compare, duplicates, outliers
from pixaudit.operators.profile import build_metadata
from pixaudit.plans.inputs import metadata
from pixaudit.session import run_dir
from pixaudit.plans.ingest import archive_table
from pixaudit.sources.archives import archive_manifest, decode_archives
from pixaudit.sources.stored import path_exists
from pixaudit.sources.tables import read_table, table_path
from pixaudit.sources.versions import TableSet

REPORTS = ["validation_results", "duplicate_images", "split_summary", "intensity_by_class",
           "intensity_effect_size", "unusual_images"]


def report_frames(meta: DataFrame, results: DataFrame) -> dict[str, DataFrame]:
    """The six exported reports, each sorted in its own order."""
    dups = duplicates.find_duplicates(meta).select(
        "pixel_sha1", "n_images", F.array_join("image_ids", ",").alias("image_ids"),
        F.array_join("splits", ",").alias("splits"), "n_labels", F.col("image_ids").alias("_ids"))
    return {
        "validation_results": results.orderBy("ordinal"),
        "duplicate_images": dups.orderBy(F.col("n_images").desc(), "_ids").drop("_ids"),
        "split_summary": compare.split_summary(meta),
        "intensity_by_class": compare.intensity_by_class(meta),
        "intensity_effect_size": compare.intensity_effect_size(meta),
        "unusual_images": outliers.unusual_images(meta),
    }


def write_csv_reports(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as a CSV folder with a header; one row per report with its data rows."""
    rows = []
    for name, df in frames.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
        n = spark.read.option("header", True).option("multiLine", True).csv(path).count()
        rows.append((name, int(n)))
    return spark.createDataFrame(rows, "report string, rows_written long")


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the six reports over the stored metadata, whatever the check statuses."""
    out_dir = out_dir or run_dir(spark, "export_reports")
    meta = metadata(spark, data_dir)
    results = checks.quality_check_suite(meta)
    return write_csv_reports(spark, report_frames(meta, results), out_dir)


def build_validate_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          expected: dict[str, int] | None = None,
                          shape: tuple[int, int] = checks.EXPECTED_SHAPE) -> DataFrame:
    """Decode, profile, store, check, gate and export; returns the six check rows.

    ``data_dir`` holds ``.npz`` files or a stored listing of them; published
    digests are optional.  Malformed archives and those that contradict their
    digest are left out and stored with the reason.  The check tables are
    stored whatever the outcome; the reports are exported only without FAIL.
    """
    out_dir = out_dir or run_dir(spark, "build_validate_export")
    tables = TableSet(spark, out_dir)
    built: dict[str, str] = {}

    def write(name: str, rows: DataFrame, *partition: str) -> DataFrame:
        built[name] = tables.new_folder(name)
        rows.write.partitionBy(*partition).parquet(built[name])
        return spark.read.parquet(built[name])

    archives = archive_table(spark, data_dir)
    excluded = spark.createDataFrame([], "path string, source_file string, reason string")
    if path_exists(spark, table_path(data_dir, "archive_digests")):
        excluded = A.corrupt_archives(archives, read_table(spark, data_dir, "archive_digests"))
    excluded = write("excluded_archives", excluded)
    archives = archives.join(excluded.select("path"), "path", "left_anti")
    # Record ids are unique per decoded row and fixed by this single write.
    decoded = write("decoded_images", decode_archives(archives).withColumn("record_id", F.monotonically_increasing_id()))
    write("rejected_archives", A.rejected_archives(decoded).unionByName(excluded))
    meta = write("image_metadata", build_metadata(A.ingest_images(decoded, extra=["record_id"]), keep=[]), "split")

    dims = A.check_dimensions(archive_manifest(archives, values=False).where(F.col("archive_problem").isNull()), shape)
    results = write("validation_results", checks.quality_check_suite(meta, expected, shape, dimensions=dims))
    write("low_variance_images", checks.find_low_variance(meta))
    write("duplicate_images", duplicates.find_duplicates(meta))
    while not tables.publish(tables.latest()[0] + 1, built):  # another build took the number
        pass

    checks.enforce_key(meta, "image_id")
    if checks.quality_gate(results).first()["export_allowed"]:
        write_csv_reports(spark, report_frames(meta, results), os.path.join(out_dir, "reports"))
    return results.orderBy("ordinal")


def built_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the last complete build in ``out_dir`` by name; none before the first."""
    return {name: spark.read.parquet(folder) for name, folder in TableSet(spark, out_dir).latest()[1].items()}
