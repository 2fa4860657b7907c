"""Drift limits, harmonised images, ledger runs and linked groups on small rows made up for the tests."""

from datetime import datetime, timezone
from hashlib import sha256

import numpy as np
import pytest

from pixaudit.operators import drift, harmonise, ledger, metrics, near_duplicates, profile, sites

FEED = ("delivery_id long, source_uri string, site_code string, acquired_at timestamp, received_at timestamp, label long, "
        "height long, width long, channels long, dtype string, pixels binary")
LEDGER = ("entry_id long, content_sha256 string, height long, width long, channels long, dtype string, "
          "source_uris array<string>, status string, last_error string, attempts long, pipeline_version long")


def delivery(i, pixels, uri=None, site="a", day=5, label=None, shape=(1, 1, 1), dtype="uint8", received=1):
    at = datetime(2026, 1, day, tzinfo=timezone.utc)
    return (i, uri or f"u{i}", site, at, datetime(2026, 3, received, tzinfo=timezone.utc), label, *shape, dtype, pixels)


def test_a_week_alerts_beyond_the_limits_of_earlier_weeks_of_its_site(spark):
    rows = [delivery(i, bytes([10 + 2 * (i % 2)]), day=5) for i in range(20)]
    rows += [rows[0]]  # a repeated delivery counts once
    rows += [delivery(20 + i, bytes([20]), day=12) for i in range(4)]
    rows += [delivery(30, bytes([255]), site="b", day=12), delivery(31, None, day=12)]
    got = {(r.site_code, r.week_start.day, r.statistic): r for r in drift.drift_alerts(spark.createDataFrame(rows, FEED)).collect()}
    first, second = got["a", 5, "mean_intensity"], got["a", 12, "mean_intensity"]
    assert (first.n, first.value, first.n_before, first.centre, first.alert) == (20, 11.0, 0, None, False)
    assert (second.n, second.value, second.n_before, second.centre, second.sd, second.alert) == (4, 20.0, 20, 11.0, 1.025978, True)
    assert not got["b", 12, "mean_intensity"].alert and ("a", 5, "label_rate") not in got
    assert not got["a", 12, "std_intensity"].alert  # contrast is 0 in both weeks


def test_images_of_other_forms_are_averaged_into_the_grid(spark):
    own = bytes(range(256)) * 3 + bytes(16)
    wide = np.repeat([[0, 4095]], 28, axis=1).repeat(30, axis=0).astype("<u2")
    grey = np.full((5, 7, 3), 0.5, "<f4")
    grey[..., 2] = np.nan
    rows = [delivery(1, own, shape=(28, 28, 1)), delivery(2, wide.tobytes(), shape=(30, 56, 1), dtype="uint16"),
            delivery(3, grey.tobytes(), shape=(5, 7, 3), dtype="float32"), delivery(4, b"", shape=(0, 3, 1))]
    got = {r.delivery_id: r for r in harmonise.harmonise_deliveries(spark.createDataFrame(rows, FEED)).collect()}
    assert set(got) == {1, 2, 3}
    assert bytes(got[1].pixels) == own and not got[1].converted
    assert bytes(got[2].pixels) == (bytes(14) + b"\xff" * 14) * 28 and got[2].mean_intensity == 127.5
    assert set(got[3].pixels) == {85} and got[3].converted


def test_a_ledger_run_retries_merges_and_adds_content(spark):
    new, known, odd = bytes([1]), bytes([2]), bytes([3])
    key = lambda b: (sha256(b).hexdigest(), 1, 1, 1, "uint8")
    entries = [
        (1, *key(known), ["k"], "ok", None, 1, 2),
        (2, None, None, None, None, None, ["late"], "failed", "missing_payload", 1, 1),  # its address delivers known content
        (3, None, None, None, None, None, ["bad"], "failed", "old", 2, 1),  # its address delivers a broken image
        (4, *key(odd), ["o"], "failed", "old", 3, 1),  # at the cap
        (5, None, None, None, None, None, ["z", "a", "z"], "failed", "old", 1, 1)]
    feed = spark.createDataFrame([delivery(1, new, "n"), delivery(2, known, "late"), delivery(3, None, "bad"),
                                  delivery(4, odd, "o2"), delivery(5, new, "n2")], FEED)
    table = spark.createDataFrame(entries, LEDGER)
    got = {r.entry_id: (r.content_sha256, r.source_uris, r.status, r.last_error, r.attempts, r.pipeline_version)
           for r in ledger.full_run(table, feed).collect()}
    assert got == {
        1: (key(known)[0], ["k", "late"], "ok", None, 1, 3),
        3: (None, ["bad"], "failed", "missing_payload", 3, 1),
        4: (key(odd)[0], ["o"], "failed", "old", 3, 1),
        5: (None, ["a", "z"], "failed", "old", 1, 1),
        None: (key(new)[0], ["n", "n2"], "ok", None, 1, 3)}
    added = ledger.new_content_metadata(table, feed).collect()
    assert [(r.content_sha256, r.mean_intensity) for r in added] == [(key(new)[0], 1.0)]
    assert ledger.new_content_metadata(ledger.full_run(table, feed), feed).count() == 0


def test_chains_of_patients_and_identical_images_stay_together(spark):
    rows = [(1, "p", "x"), (2, "p", "y"), (3, "q", "y"), (4, None, "z"), (5, None, "w"), (6, "r", "w")]
    got = sites.leakage_safe_split(spark.createDataFrame(rows, "record_id long, patient_ref string, pixel_sha1 string")).collect()
    assert {r.record_id: (r.group_id, r.group_size) for r in got} == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}
    assert len({(r.group_id, r.new_split) for r in got}) == 3


def test_calibration_bins_hold_equal_shares_and_keep_ties_together(spark):
    rows = [("a", 0.1, 0), ("b", 0.1, 1), ("a", 0.5, 1), ("a", 0.9, 1)]
    got = metrics.calibration_by_group(spark.createDataFrame(rows, "site string, score double, label long"), "site", bins=2).collect()
    assert sorted((r.site, r.decile, r.n, r.predicted_rate, r.observed_rate) for r in got) == [
        ("a", 1, 1, 0.1, 0.0), ("a", 2, 2, pytest.approx(0.7), 1.0), ("b", 1, 1, 0.1, 1.0)]


def test_near_copies_with_a_changed_patch_are_found(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(40):
        image = rng.integers(0, 256, (28, 28), np.uint8)
        changed = image.copy()
        y, x = rng.integers(0, 23, 2)
        changed[y:y + 6, x:x + 6] ^= 0x40
        rows += [(2 * i, image.tobytes()), (2 * i + 1, changed.tobytes())]
    records = spark.createDataFrame(rows, "record_id long, raw binary").selectExpr(
        "*", "28L AS height", "28L AS width", "1L AS channels", "'uint8' AS dtype")
    pairs = near_duplicates.near_duplicate_pairs(profile.profile_records(records), records).collect()
    assert {(r.record_id_a, r.record_id_b) for r in pairs} == {(2 * i, 2 * i + 1) for i in range(40)}
