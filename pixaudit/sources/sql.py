"""Spark SQL over the stored tables.

``register_tables`` exposes every table of a data folder (and, on request,
the derived image metadata) as temporary views under their names; ``run_sql``
runs a query text or a ``.sql`` file against them.  Queries use Spark's SQL
dialect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pixaudit.sources.stored import path_exists
from pixaudit.sources.tables import IMAGE_TABLES, read_table, table_path


def register_tables(spark: SparkSession, data_dir: str, with_metadata: bool = True) -> list[str]:
    """Create temporary views for the tables present under ``data_dir``; return their names."""
    names = []
    for name in IMAGE_TABLES:
        if path_exists(spark, table_path(data_dir, name)):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
            names.append(name)
    if with_metadata and "image_records" in names:
        from pixaudit.plans.inputs import metadata

        metadata(spark, data_dir).createOrReplaceTempView("image_metadata")
        names.append("image_metadata")
    return names


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a SQL text, or the contents of a ``.sql`` file, over the registered tables."""
    if query.strip().endswith(".sql") and os.path.exists(query.strip()):
        with open(query.strip()) as f:
            query = f.read()
    register_tables(spark, data_dir)
    return spark.sql(query.strip().rstrip(";"))
