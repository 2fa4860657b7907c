"""Stored tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of the image audit and the columns every reader may rely on.
IMAGE_TABLES = ("image_records", "scan_feed", "image_ledger", "array_archives",
                "archive_digests", "site_registry")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table, optionally only some of its columns (pruned at the scan)."""
    from pixaudit.session import ship_package

    ship_package(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
