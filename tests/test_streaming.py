"""Streaming jobs: a restart resumes from the checkpoint and neither loses nor repeats rows."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pixaudit.operators import feed as Fd
from pixaudit.streaming import feed as stream


@pytest.fixture()
def feed_in_two_parts(tmp_path, medium):
    table = pq.read_table(os.path.join(medium, "scan_feed.parquet"))
    half = table.num_rows // 2
    (tmp_path / "scan_feed.parquet").mkdir()
    pq.write_table(table.slice(0, half), tmp_path / "scan_feed.parquet" / "part-1.parquet")
    pq.write_table(table.slice(half), tmp_path / "part-2.parquet")
    return str(tmp_path), str(tmp_path / "part-2.parquet")


def test_restart_appends_only_new_rows(spark, feed_in_two_parts, medium):
    location, second = feed_in_two_parts
    first = stream.feed_stream_ingest(spark, location).count()
    assert stream.feed_stream_ingest(spark, location).count() == first  # rerun adds nothing
    shutil.move(second, os.path.join(location, "scan_feed.parquet", "part-2.parquet"))
    got = stream.feed_stream_ingest(spark, location)
    batch = Fd.valid_deliveries(spark.read.parquet(os.path.join(medium, "scan_feed.parquet")))
    assert got.count() == got.select("delivery_id").distinct().count()
    assert got.count() == batch.select("delivery_id").distinct().count()
    q = stream.feed_quarantine(spark, location)
    assert q.count() == Fd.quarantine(spark.read.parquet(os.path.join(medium, "scan_feed.parquet"))).count()


def test_daily_rollup_counts_each_delivery_once_across_batches(spark, feed_in_two_parts, medium):
    location, second = feed_in_two_parts
    stream.feed_daily_volume(spark, location).count()
    shutil.move(second, os.path.join(location, "scan_feed.parquet", "part-2.parquet"))
    got = stream.feed_daily_volume(spark, location)
    full = spark.read.parquet(os.path.join(medium, "scan_feed.parquet"))
    n_ids = full.select("delivery_id").distinct().count()
    assert got.agg(F.sum("n_deliveries")).first()[0] == n_ids
    assert got.count() == got.select("site_code", "day").distinct().count()


def test_ingest_partitions_by_site_and_day(spark, medium):
    paths = stream.run_feed_ingest(spark, medium)
    names = os.listdir(paths["valid"].replace("file:", ""))
    assert any(n.startswith("site_code=") for n in names)


def test_ingest_writes_one_file_per_site_and_day(spark, tmp_path, medium):
    shutil.copy(os.path.join(medium, "scan_feed.parquet"), tmp_path / "scan_feed.parquet")
    paths = stream.run_feed_ingest(spark, str(tmp_path))
    files = [(folder, f) for folder, _, names in os.walk(paths["valid"].replace("file:", "")) for f in names if f.endswith(".parquet")]
    assert files and len(files) == len({folder for folder, _ in files})


def test_weekly_drift_same_whether_fed_at_once_or_in_two_parts(spark, feed_in_two_parts, medium, tmp_path_factory):
    location, second = feed_in_two_parts
    stream.site_drift_weekly(spark, location).count()
    shutil.move(second, os.path.join(location, "scan_feed.parquet", "part-2.parquet"))
    split_run = {(r["site_code"], r["week_start"]): r for r in stream.site_drift_weekly(spark, location).collect()}
    whole = tmp_path_factory.mktemp("whole")
    shutil.copy(os.path.join(medium, "scan_feed.parquet"), whole / "scan_feed.parquet")
    one_run = {(r["site_code"], r["week_start"]): r for r in stream.site_drift_weekly(spark, str(whole)).collect()}
    assert set(split_run) == set(one_run)
    for k, r in one_run.items():
        s = split_run[k]
        assert (s["n"], s["n_other_size"]) == (r["n"], r["n_other_size"])
        for c in ("avg_mean_intensity", "avg_std_intensity", "pos_rate"):
            assert (s[c] is None and r[c] is None) or s[c] == pytest.approx(r[c], rel=1e-12)


def test_days_and_weeks_are_utc_in_any_session(spark):
    from datetime import date, datetime, timezone

    from pixaudit.functions.times import utc_date, utc_week_start

    rows = spark.sql("SELECT timestamp_seconds(s) AS at FROM VALUES (1767571200), (1767571199), (-1) AS t(s)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in rows.select(utc_date("at"), F.unix_seconds(utc_week_start("at"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    monday = lambda *d: int(datetime(*d, tzinfo=timezone.utc).timestamp())
    assert got == [(date(2026, 1, 5), monday(2026, 1, 5)), (date(2026, 1, 4), monday(2025, 12, 29)),
                   (date(1969, 12, 31), monday(1969, 12, 29))]
