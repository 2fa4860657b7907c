"""Archive decoding round trips and malformed archives, on .npz files the test writes."""

import io
import os
import zipfile

import numpy as np
import pytest

from pixaudit.plans import build


def npz_bytes(**arrays) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    # Archives made up for the test: random pixels, one well-formed file and one per kind of damage.
    rng = np.random.default_rng(0)
    d = tmp_path_factory.mktemp("archives")
    good = {"train_images": rng.integers(0, 256, (5, 28, 28), dtype=np.uint8),
            "train_labels": rng.integers(0, 2, (5, 1), dtype=np.uint8),
            "val_images": rng.integers(0, 256, (3, 28, 28, 1), dtype=np.uint8),
            "val_labels": rng.integers(0, 2, (3,), dtype=np.uint8)}
    files = {
        "a-good.npz": npz_bytes(**good),
        "b-rgb.npz": npz_bytes(train_images=rng.integers(0, 256, (2, 28, 28, 3), dtype=np.uint8),
                               train_labels=np.array([0, 1], dtype=np.int64)),
        "c-unpaired.npz": npz_bytes(train_images=good["train_images"]),
        "d-short-labels.npz": npz_bytes(train_images=good["train_images"], train_labels=np.zeros(4, np.uint8)),
        "e-rank2.npz": npz_bytes(train_images=np.zeros((5, 28), np.uint8), train_labels=np.zeros(5, np.uint8)),
        "f-float.npz": npz_bytes(test_images=np.array([[[np.nan]]], dtype=np.float32).repeat(28, 1).repeat(28, 2),
                                 test_labels=np.zeros(1, np.uint8)),
        "g-stray.npz": npz_bytes(train_images=good["train_images"], train_labels=good["train_labels"],
                                 readme=np.zeros(3, np.uint8)),
    }
    for name, blob in files.items():
        (d / name).write_bytes(blob)
    (d / "h-truncated.npz").write_bytes(files["a-good.npz"][:200])
    return str(d), good


def test_build_from_a_folder_of_archives_ignores_shapes_of_rejected_ones(spark, tmp_path):
    rng = np.random.default_rng(2)
    arrays = {f"{s}_images": rng.integers(0, 255, (6, 28, 28), np.uint8) for s in ("train", "val", "test")}
    arrays |= {f"{s}_labels": np.arange(6, dtype=np.uint8) % 2 for s in ("train", "val", "test")}
    np.savez(tmp_path / "good.npz", **arrays)
    np.savez(tmp_path / "flat.npz", train_images=np.zeros((3, 28), np.uint8), train_labels=np.zeros(3, np.uint8))
    out = str(tmp_path / "out")
    status = {r["check"]: r["status"] for r in build.build_validate_export(
        spark, str(tmp_path), out, expected={"train": 6, "val": 6, "test": 6}).collect()}
    assert status["image_dimensions"] == "PASS"
    assert [r["source_file"] for r in build.built_tables(spark, out)["rejected_archives"].collect()] == ["flat.npz"]
