"""Ledger merge rules and idempotence, on the stored ledger and feed."""

import hashlib

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from pixaudit.operators import ledger as L
from pixaudit.operators.feed import valid_deliveries
from pixaudit.plans.stored_ledger import StoredLedger
from pixaudit.sources.tables import read_table


def as_ledger(merged):
    return merged.select(
        F.monotonically_increasing_id().alias("entry_id"), *L.CONTENT_KEY, "source_uris", "status",
        "last_error", "attempts", "pipeline_version",
        F.current_timestamp().alias("first_seen"), F.current_timestamp().alias("updated_at"))


def test_merge_is_idempotent(spark, medium):
    ledger, feed = read_table(spark, medium, "image_ledger"), read_table(spark, medium, "scan_feed")
    once = L.merge_ledger(ledger, feed).cache()
    twice = L.merge_ledger(as_ledger(once), feed)
    a = sorted(tuple(r) for r in once.select(*L.LEDGER_OUTPUT).collect())
    b = sorted(tuple(r) for r in twice.select(*L.LEDGER_OUTPUT).collect())
    assert a == b
    ok = L.incremental_ingest(ledger, feed).count()
    assert ok == once.where("status = 'ok'").count()


def test_capped_failures_are_left_alone(spark, medium):
    ledger, feed = read_table(spark, medium, "image_ledger"), read_table(spark, medium, "scan_feed")
    capped = {r["entry_id"] for r in ledger.where("status = 'failed' AND attempts >= 3").collect()}
    retried = {r["entry_id"] for r in L.retry_failed(ledger, feed).collect()}
    assert not (capped & retried)


def test_recompute_list_skips_current_and_unknown_content(spark, medium):
    rows = L.version_recompute(read_table(spark, medium, "image_ledger")).collect()
    assert all(r["pipeline_version"] < 3 and r["content_sha256"] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_second_run_over_the_same_deliveries_changes_nothing(spark, folder, tmp_path):
    start, feed = read_table(spark, data_dir(folder), "image_ledger"), read_table(spark, data_dir(folder), "scan_feed")
    ledger = StoredLedger(spark, str(tmp_path))
    rows = lambda df: sorted((hashable(r) for r in df.collect()), key=str)
    ledger.run(feed, start)
    first = [rows(t) for t in (ledger.entries(), ledger.metadata(), ledger.without_pixels())]
    assert first[0] == rows(L.full_run(start, feed))
    ledger.run(feed, start)
    assert [rows(t) for t in (ledger.entries(), ledger.metadata(), ledger.without_pixels())] == first

    raised = L.version_recompute(start).select("entry_id").join(start.select("entry_id", *L.CONTENT_KEY), "entry_id").select(*L.CONTENT_KEY)
    profiled = ledger.metadata().select(*L.CONTENT_KEY)
    assert profiled.count() == profiled.distinct().count()
    assert raised.join(profiled.union(ledger.without_pixels().select(*L.CONTENT_KEY)), L.CONTENT_KEY, "left_anti").where(
        "height is not null and width is not null and channels is not null and dtype is not null").count() == 0


def test_only_new_deliveries_count_as_attempts_and_late_pixels_are_profiled(spark, medium, tmp_path):
    feed = read_table(spark, medium, "scan_feed")
    valid = valid_deliveries(feed).where("dtype = 'uint8'").orderBy("delivery_id").limit(1)
    image = valid.first()
    # Made up for the test: a failed entry that only a delivery without pixels matches, and an old entry of known content.
    broken = valid.withColumn("pixels", F.lit(None).cast("binary")).withColumn("source_uri", F.lit("made/up"))
    key = (hashlib.sha256(image.pixels).hexdigest(), image.height, image.width, image.channels, image.dtype)
    start = spark.createDataFrame([(1, None, None, None, None, None, ["made/up"], "failed", "old", 1, 1),
                                   (2, *key, ["elsewhere"], "ok", None, 1, 1)], read_table(spark, medium, "image_ledger")
                                  .select(*L.RUN_COLUMNS).schema)
    ledger = StoredLedger(spark, str(tmp_path))
    attempts = lambda: {r.entry_id: r.attempts for r in ledger.entries().collect()}
    for _ in range(2):
        ledger.run(broken, start)
        assert attempts() == {1: 2, 2: 1}
        assert ledger.metadata().count() == 0 and [r.entry_id for r in ledger.without_pixels().collect()] == [2]
    again = broken.withColumn("delivery_id", F.col("delivery_id") + 1)
    ledger.run(broken.union(again).union(valid.withColumn("delivery_id", F.col("delivery_id") + 2)), start)
    assert attempts() == {1: 3, 2: 1}
    assert ledger.metadata().first().pixel_sha1 == hashlib.sha1(image.pixels).hexdigest() and ledger.without_pixels().count() == 0


def hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_mark_recomputed_touches_only_listed_entries(spark, medium):
    ledger = read_table(spark, medium, "image_ledger")
    todo = L.version_recompute(ledger)
    after = L.mark_recomputed(ledger, todo)
    assert L.version_recompute(after).count() == 0
    ids = {r["entry_id"] for r in todo.collect()}
    before = {r["entry_id"]: hashable(r) for r in ledger.collect()}
    for r in after.collect():
        if r["entry_id"] not in ids:
            assert hashable(r) == before[r["entry_id"]]
