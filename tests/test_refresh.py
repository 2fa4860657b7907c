"""Derived tables that follow their sources: archives and record files that arrive, change, break or go."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixaudit.operators.profile import build_metadata
from pixaudit.plans import refresh
from pixaudit.plans.inputs import metadata, record_profiles, records
from pixaudit.sources.incremental import FollowingTable
from pixaudit.sources.versions import TableSet


def save(folder, name, n, seed, **more):
    """An archive of random pixels, made up for the test."""
    rng = np.random.default_rng(seed)
    np.savez(folder / name, train_images=rng.integers(0, 255, (n, 28, 28), np.uint8), train_labels=np.zeros(n, np.uint8),
             val_images=rng.normal(size=(2, 4, 5)), val_labels=np.ones((2, 1), np.int64), **more)


def state(spark, location):
    rows = FollowingTable(spark, location).rows().select("path", "split", "split_index", "pixel_sha1", "run").collect()
    return {(os.path.basename(r.path), r.split, r.split_index): (r.pixel_sha1, r.run) for r in rows}


def test_of_two_writers_one_publishes_a_version(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    assert tables.latest() == (0, {})
    assert tables.publish(1, {"x": 1}) and not tables.publish(1, {"x": 2})
    assert tables.latest() == (1, {"x": 1})


@pytest.mark.parametrize("cutoff", [dt.datetime(2020, 1, 1), refresh.CUTOFF, dt.datetime(2040, 1, 1)])
def test_the_cutoff_between_runs_changes_run_numbers_only(spark, small, cutoff):
    rows = refresh.refresh_archive_metadata(spark, small, cutoff).drop("run")
    whole = refresh.refresh_archive_metadata(spark, small).drop("run")
    assert rows.count() > 0 and rows.exceptAll(whole).count() == 0 and whole.exceptAll(rows).count() == 0


def test_moments_of_any_numeric_type(spark):
    arrays = [np.array([1, 2, 9], "<i8"), np.array([0.5, np.nan], "<f8"), np.array([], "<u1"), np.array([True, False])]
    df = spark.createDataFrame([(a.tobytes(), a.dtype.name) for a in arrays], "raw binary, dtype string")
    got = df.select(refresh.value_moments("raw", "dtype").alias("m")).select("m.*").collect()
    assert (got[0].mean, got[3].mean) == (4.0, 0.5) and got[0].std == pytest.approx(np.std([1, 2, 9]))
    assert all(r.mean is None or np.isnan(r.mean) for r in got[1:3])


def test_a_new_record_file_is_profiled_alone(spark, small, tmp_path):
    data = tmp_path / "image_records.parquet"
    data.mkdir()
    source = pq.read_table(os.path.join(small, "image_records.parquet"))
    write = lambda name, start, n: pq.write_table(source.slice(start, n), data / name)
    write("part-0.parquet", 0, 20)
    write("part 1%20.parquet", 20, 20)
    assert metadata(spark, str(tmp_path)).count() == len(set(source["record_id"].to_pylist()[:40]))
    write("part-2.parquet", 40, 15)
    meta = metadata(spark, str(tmp_path))
    runs = dict(record_profiles(spark, str(tmp_path)).rows().groupBy("run").count().collect())
    assert runs == {1: 40, 2: 15}
    expected = build_metadata(records(spark, str(tmp_path))).select(meta.columns)
    assert meta.exceptAll(expected).count() == 0 and expected.exceptAll(meta).count() == 0
    assert any("split=train" in f for f in meta.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def test_partition_values_stay_text(spark, tmp_path):
    table = FollowingTable(spark, str(tmp_path))
    source = spark.createDataFrame([("p", dt.datetime(2026, 1, 1), 1)], "path string, modified timestamp, length long")
    table.refresh(source, lambda due: due.select("path", F.explode(F.array(F.lit("01"), F.lit(""))).alias("split"), F.lit(pa.__name__).alias("x")))
    assert sorted(r.split for r in table.rows().collect()) == ["", "01"]
