"""Inputs shared by the jobs: stored tables and the derived image metadata."""

from __future__ import annotations

import hashlib
import os
import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.operators.profile import METADATA_COLUMNS, number_images, profile_records
from pixaudit.session import checkpoint_root
from pixaudit.sources.incremental import FollowingTable
from pixaudit.sources.stored import code_digest, full_path, is_folder, stored_table
from pixaudit.sources.tables import read_table, table_path


# Modules whose code decides the stored metadata's content.
PROFILE_CODE = ["pixaudit.operators.profile", "pixaudit.functions.pixels"]
METADATA_CODE = [*PROFILE_CODE, "pixaudit.functions.positions", "pixaudit.functions.labels"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded labelled images, one row per decode (repeats included)."""
    return read_table(spark, data_dir, "image_records")


def record_profiles(spark: SparkSession, data_dir: str) -> FollowingTable:
    """The profile of every record row, brought up to date: only files that are new or changed are decoded."""
    path = table_path(data_dir, "image_records")
    schema = records(spark, data_dir).schema
    key = hashlib.sha1(f"{full_path(spark, path)} {schema.json()} {code_digest(PROFILE_CODE)}".encode()).hexdigest()[:20]
    table = FollowingTable(spark, os.path.join(checkpoint_root(spark), "pixaudit", "record_profiles", key))
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("modificationTime").alias("modified"), "length"))

    def profiled(due: DataFrame) -> DataFrame:
        names = [urllib.parse.unquote(r.path) for r in due.select("path").collect()]  # a reader's list of files, as ever
        reader = spark.read.schema(schema)
        rows = (reader.option("basePath", path) if is_folder(spark, path) else reader).parquet(*names)
        return profile_records(rows.select("*", F.col("_metadata.file_path").alias("path")))

    table.refresh(files, profiled)
    return table


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image metadata of ``image_records`` with site and patient context, partitioned by split.

    Built once per input and stored.  After a change of the input, only its
    new and changed files are profiled again.
    """
    path = table_path(data_dir, "image_records")
    meta = stored_table(spark, "image_metadata", [path], lambda: number_images(record_profiles(spark, data_dir).rows()),
                        code=METADATA_CODE, partition="split")
    return meta.select(*METADATA_COLUMNS, *[c for c in meta.columns if c not in METADATA_COLUMNS])
