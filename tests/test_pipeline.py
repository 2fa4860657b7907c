"""The build entry point stores its tables always and exports reports only without FAIL."""

import hashlib
import io
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pixaudit.plans import build


def write_inputs(folder, label_seven=False):
    # An archive and its digest made up for the test, optionally with one invalid label.
    rng = np.random.default_rng(5)
    labels = np.array([0, 1] * 10, dtype=np.uint8)
    if label_seven:
        labels[0] = 7
    buf = io.BytesIO()
    np.savez(buf, train_images=rng.integers(0, 256, (20, 28, 28), dtype=np.uint8), train_labels=labels,
             val_images=rng.integers(0, 256, (6, 28, 28), dtype=np.uint8),
             val_labels=np.array([0, 1] * 3, dtype=np.uint8))
    blob = buf.getvalue()
    now = pd.Timestamp("2026-01-01", tz="UTC")
    pq.write_table(pa.table({"path": ["landing/x.npz"], "modified": [now], "length": [len(blob)],
                             "content": [blob]}), os.path.join(folder, "array_archives.parquet"))
    pq.write_table(pa.table({"file_name": ["x.npz"], "md5": [hashlib.md5(blob).hexdigest()],
                             "byte_size": [len(blob)], "published_at": [now]}),
                   os.path.join(folder, "archive_digests.parquet"))


def test_export_runs_when_nothing_fails(spark, tmp_path):
    write_inputs(tmp_path)
    out = str(tmp_path / "out")
    res = build.build_validate_export(spark, str(tmp_path), out, expected={"train": 20, "val": 6})
    statuses = {r["check"]: r["status"] for r in res.collect()}
    assert "FAIL" not in statuses.values(), statuses
    assert sorted(os.listdir(os.path.join(out, "reports"))) == sorted(build.REPORTS)
    meta = build.built_tables(spark, out)["image_metadata"]
    assert all("split=" in path for path in meta.inputFiles())
    assert meta.count() == 26 and {r["split"] for r in meta.select("split").distinct().collect()} == {"train", "val"}
    summary = spark.read.option("header", True).csv(os.path.join(out, "reports", "split_summary"))
    assert summary.columns == ["ordinal", "split", "total_images", "normal_images", "pneumonia_images", "pct_pneumonia"]


def test_fail_blocks_export_but_tables_are_stored(spark, tmp_path):
    write_inputs(tmp_path, label_seven=True)
    out = str(tmp_path / "out")
    res = build.build_validate_export(spark, str(tmp_path), out, expected={"train": 20, "val": 6})
    assert {r["check"]: r["status"] for r in res.collect()}["label_values"] == "FAIL"
    assert not os.path.exists(os.path.join(out, "reports"))
    assert {"image_metadata", "validation_results", "low_variance_images", "duplicate_images"} <= set(build.built_tables(spark, out))


def test_a_build_that_stops_between_two_tables_leaves_the_last_one_whole(spark, tmp_path, monkeypatch):
    write_inputs(tmp_path)
    out = str(tmp_path / "out")
    run = lambda: build.build_validate_export(spark, str(tmp_path), out, expected={"train": 20, "val": 6})
    labels = lambda: {name: sorted(map(str, t.collect())) for name, t in build.built_tables(spark, out).items()}
    run()
    before = labels()
    write_inputs(tmp_path, label_seven=True)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(build.checks, "find_low_variance", stop)
        with pytest.raises(KeyboardInterrupt):
            run()
    assert labels() == before
    run()
    after = labels()
    assert after["validation_results"] != before["validation_results"] and len(after["image_metadata"]) == 26
