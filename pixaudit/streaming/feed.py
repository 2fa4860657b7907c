"""Streaming jobs over the delivery feed.

The feed is read with Structured Streaming as a file source.  Each job keeps
its checkpoint and output under a folder keyed by the job and the source
location, so a restart resumes where it stopped: file sinks commit each
micro-batch exactly once, and the upsert sinks write one folder per batch id,
which a replayed batch overwrites.  Jobs run with ``availableNow`` and then
return the stored result as a batch DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pixaudit.functions.pixels import pixel_profile, restore_nan
from pixaudit.functions.times import utc_date, utc_week_start
from pixaudit.operators.feed import with_delivery_checks
from pixaudit.session import job_dir
from pixaudit.sources.stored import full_path, is_folder, path_exists
from pixaudit.sources.tables import table_path

INGEST_COLUMNS = ["delivery_id", "source_uri", "site_code", "patient_ref", "acquired_at", "received_at",
                  "ingest_date", "label", "height", "width", "channels", "dtype", "pixel_sha1",
                  "mean_intensity", "std_intensity"]
QUARANTINE_COLUMNS = ["delivery_id", "source_uri", "site_code", "received_at", "reason", "expected_bytes",
                      "actual_bytes"]


def read_feed_stream(spark: SparkSession, location: str, table: str = "scan_feed",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivery table under ``location``, one file or a folder of files, as a stream."""
    path = table_path(location, table)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    # A stream watches folders; of this one it takes the table's file alone.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(location)


def _profiled(valid: DataFrame) -> DataFrame:
    p = F.col("_p")
    return valid.withColumn("_p", pixel_profile("pixels", "dtype")).select(
        "*", F.sha1("pixels").alias("pixel_sha1"),
        restore_nan(p["mean"], p["has_nan"]).alias("mean_intensity"),
        restore_nan(p["std"], p["has_nan"]).alias("std_intensity")).drop("_p")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_feed_ingest(spark: SparkSession, location: str) -> dict[str, str]:
    """Stream the feed into a valid-delivery table and a quarantine table.

    Valid deliveries (first copy of each delivery_id) are profiled and appended
    partitioned by site_code and ingest_date; invalid ones are appended to the
    quarantine with their first broken rule.  Invalid rows never stop the run.
    Returns the table locations.
    """
    base = job_dir(spark, "feed_ingest", full_path(spark, location))
    paths = {"valid": f"{base}/valid", "quarantine": f"{base}/quarantine"}
    checked = with_delivery_checks(read_feed_stream(spark, location))
    # Repeats are dropped after profiling, so that state and shuffle never hold pixels.
    valid = _profiled(checked.where(F.col("reason").isNull())).withColumn("ingest_date", utc_date("received_at")) \
        .select(*INGEST_COLUMNS).dropDuplicates(["delivery_id"]) \
        .repartition("site_code", "ingest_date")  # a folder's rows in one file, not one from every task
    q1 = (valid.writeStream.format("parquet").partitionBy("site_code", "ingest_date")
          .option("checkpointLocation", f"{base}/_checkpoints/valid").option("path", paths["valid"])
          .trigger(availableNow=True).start())
    bad = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).dropDuplicates(["delivery_id"])
    q2 = (bad.writeStream.format("parquet")
          .option("checkpointLocation", f"{base}/_checkpoints/quarantine").option("path", paths["quarantine"])
          .trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    return paths


_INGEST_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("source_uri", T.StringType()),
    T.StructField("patient_ref", T.StringType()), T.StructField("acquired_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("label", T.LongType()),
    T.StructField("height", T.LongType()), T.StructField("width", T.LongType()),
    T.StructField("channels", T.LongType()), T.StructField("dtype", T.StringType()),
    T.StructField("pixel_sha1", T.StringType()), T.StructField("mean_intensity", T.DoubleType()),
    T.StructField("std_intensity", T.DoubleType()), T.StructField("site_code", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])


def feed_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Valid deliveries as stored by the streaming ingest, one row per delivery_id."""
    paths = run_feed_ingest(spark, location)
    return spark.read.schema(_INGEST_SCHEMA).parquet(paths["valid"]).select(*INGEST_COLUMNS)


def feed_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Invalid deliveries as stored by the streaming ingest, each once with its reason."""
    paths = run_feed_ingest(spark, location)
    return spark.read.parquet(paths["quarantine"]).select(*QUARANTINE_COLUMNS)


# Upsert-style rollups -------------------------------------------------------------------------------------------

def _upsert_sink(out: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={epoch}")
    return write


def _latest(spark: SparkSession, out: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The last emitted row per key across the per-batch folders."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def _run_rollup(spark: SparkSession, name: str, location: str, frame: DataFrame, out_schema: T.StructType,
                state_schema: T.StructType, func, keys: list[str]) -> DataFrame:
    base = job_dir(spark, name, full_path(spark, location))
    out = f"{base}/rows"
    q = (frame.groupBy(*keys).applyInPandasWithState(func, out_schema, state_schema, "update",
                                                     GroupStateTimeout.NoTimeout)
         .writeStream.outputMode("update").foreachBatch(_upsert_sink(out))
         .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    return _latest(spark, out, keys, out_schema)


DAILY_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("n_deliveries", T.LongType()), T.StructField("n_valid", T.LongType()),
    T.StructField("n_patients", T.LongType()), T.StructField("bytes", T.LongType()),
])
DAILY_STATE = T.StructType([
    T.StructField("ids", T.ArrayType(T.LongType())), T.StructField("patients", T.ArrayType(T.StringType())),
    T.StructField("n_valid", T.LongType()), T.StructField("bytes", T.LongType()),
])


def _daily_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        ids, patients, n_valid, nbytes = state.get
        ids, patients = set(ids), set(patients)
    else:
        ids, patients, n_valid, nbytes = set(), set(), 0, 0
    for pdf in batches:
        pdf = pdf.drop_duplicates("delivery_id")
        new = pdf[~pdf["delivery_id"].isin(ids)]
        ids.update(int(i) for i in new["delivery_id"])
        patients.update(p for p in new["patient_ref"].dropna())
        n_valid += int(new["valid"].sum())
        nbytes += int(new["nbytes"].fillna(0).sum())
    state.update((sorted(ids), sorted(patients), n_valid, nbytes))
    yield pd.DataFrame({"site_code": [key[0]], "day": [key[1]], "n_deliveries": [len(ids)],
                        "n_valid": [n_valid], "n_patients": [len(patients)], "bytes": [nbytes]})


def feed_daily_volume(spark: SparkSession, location: str) -> DataFrame:
    """Deliveries, valid deliveries, distinct patients and payload bytes per site and UTC arrival day.

    A stateful streaming rollup: per (site, day) the state keeps the delivery
    ids and patients seen, so repeated deliveries count once across batches
    and restarts, and late rows update their own day.
    """
    s = with_delivery_checks(read_feed_stream(spark, location)).select(
        "site_code", utc_date("received_at").alias("day"), "delivery_id", "patient_ref",
        F.col("reason").isNull().alias("valid"), F.length("pixels").cast("long").alias("nbytes"))
    return _run_rollup(spark, "feed_daily_volume", location, s, DAILY_SCHEMA, DAILY_STATE, _daily_update,
                       ["site_code", "day"])


DRIFT_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("week_start", T.TimestampType()),
    T.StructField("n", T.LongType()), T.StructField("avg_mean_intensity", T.DoubleType()),
    T.StructField("avg_std_intensity", T.DoubleType()), T.StructField("pos_rate", T.DoubleType()),
    T.StructField("n_other_size", T.LongType()),
])
DRIFT_STATE = T.StructType([
    T.StructField("ids", T.ArrayType(T.LongType())),
    T.StructField("sums", T.ArrayType(T.DoubleType())),
])


def _drift_update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # sums: mean total, mean count, sd total, sd count, positives, labelled, other sizes
    if state.exists:
        ids, sums = state.get
        ids, sums = set(ids), list(sums)
    else:
        ids, sums = set(), [0.0] * 7
    for pdf in batches:
        pdf = pdf.drop_duplicates("delivery_id")
        new = pdf[~pdf["delivery_id"].isin(ids)]
        ids.update(int(i) for i in new["delivery_id"])
        m, s = new["mean_intensity"].dropna(), new["std_intensity"].dropna()
        lab = new["label"].dropna()
        lab = lab[lab.isin([0, 1])]
        sums[0] += float(m.sum()); sums[1] += len(m)
        sums[2] += float(s.sum()); sums[3] += len(s)
        sums[4] += float((lab == 1).sum()); sums[5] += len(lab)
        sums[6] += float((~new["standard_size"]).sum())
    state.update((sorted(ids), sums))
    yield pd.DataFrame({
        "site_code": [key[0]], "week_start": [key[1]], "n": [len(ids)],
        "avg_mean_intensity": [sums[0] / sums[1] if sums[1] else None],
        "avg_std_intensity": [sums[2] / sums[3] if sums[3] else None],
        "pos_rate": [sums[4] / sums[5] if sums[5] else None], "n_other_size": [int(sums[6])],
    })


def site_drift_weekly(spark: SparkSession, location: str, height: int = 28, width: int = 28,
                      channels: int = 1) -> DataFrame:
    """Per site and acquisition week: volume, mean brightness and contrast, label rate, odd sizes.

    Late rows fold into their own week; NaN statistics are left out of the
    means.  A stateful streaming rollup keyed by (site, week).
    """
    checked = with_delivery_checks(read_feed_stream(spark, location))
    valid = _profiled(checked.where(F.col("reason").isNull() & F.col("acquired_at").isNotNull()))
    s = valid.select(
        "site_code", utc_week_start("acquired_at").alias("week_start"), "delivery_id", "label",
        F.when(~F.isnan("mean_intensity"), F.col("mean_intensity")).alias("mean_intensity"),
        F.when(~F.isnan("std_intensity"), F.col("std_intensity")).alias("std_intensity"),
        ((F.col("height") == height) & (F.col("width") == width) & (F.col("channels") == channels))
        .alias("standard_size"))
    return _run_rollup(spark, "site_drift_weekly", location, s, DRIFT_SCHEMA, DRIFT_STATE, _drift_update,
                       ["site_code", "week_start"])
