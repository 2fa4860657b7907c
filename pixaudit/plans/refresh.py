"""Image metadata that follows the archives: each run profiles only new and changed ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixaudit.plans.ingest import archive_table
from pixaudit.session import run_dir
from pixaudit.sources.archives import decode_archives
from pixaudit.sources.incremental import FollowingTable

CUTOFF = dt.datetime(2026, 3, 1, tzinfo=dt.UTC)


@F.pandas_udf(T.StructType().add("mean", T.DoubleType()).add("std", T.DoubleType()))
def value_moments(raw: pd.Series, dtype: pd.Series) -> pd.DataFrame:
    """Mean and population SD of little-endian values of any numeric type."""
    out = np.full((len(raw), 2), np.nan)
    with np.errstate(invalid="ignore", over="ignore"):
        for i, (pixels, name) in enumerate(zip(raw, dtype)):
            if pixels:
                values = np.frombuffer(pixels, np.dtype(name).newbyteorder("<")).astype(float)
                out[i] = values.mean(), values.std()
    return pd.DataFrame(out, columns=["mean", "std"])


def profile_archives(archives: DataFrame) -> DataFrame:
    """Position, label, moments and pixel hash of every image; pixels are profiled where they are decoded."""
    moment = lambda name: F.coalesce(F.col(f"m.{name}"), F.lit(float("nan"))).alias(f"{name}_intensity")
    return (decode_archives(archives)
            .select("path", "split", "split_index", "label", value_moments("raw", "dtype").alias("m"), F.sha1("raw").alias("pixel_sha1"),
                    "reject_reason")
            .select("path", "split", "split_index", "label", moment("mean"), moment("std"), "pixel_sha1", "reject_reason"))


def refresh_metadata(archives: DataFrame, location: str) -> int:
    """Profile the archives that are new or changed since the last run; returns how many were.

    ``archives`` has ``path``, ``modified`` and ``length``, and ``content``
    where it is stored with the table.  A run is published as a whole, and
    archives that are no longer listed lose their rows.
    """
    table = FollowingTable(archives.sparkSession, location)
    return table.refresh(archives, lambda due: profile_archives(archives.join(due.select("path"), "path", "left_semi")))


def refresh_archive_metadata(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF, location: str | None = None) -> DataFrame:
    """Image metadata after two runs: one over the archives modified before ``cutoff``, one over all."""
    location = location or run_dir(spark, "refresh_archive_metadata")
    archives = archive_table(spark, data_dir)
    refresh_metadata(archives.where(F.col("modified") < F.lit(cutoff)), location)
    refresh_metadata(archives, location)
    return FollowingTable(spark, location).rows().select(
        "path", "split", "split_index", "label", "mean_intensity", "std_intensity", "pixel_sha1", "run")
