"""Near-duplicate pairs against brute force; duplicate verification and lookup on stored rows."""

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pixaudit.operators.duplicates import lookup_pixels, verify_duplicates
from pixaudit.operators.near_duplicates import edge_keys, label_noise_candidates, near_duplicate_pairs
from pixaudit.plans.inputs import metadata, records


def brute_force_pairs(path, d=4.0):
    t = pq.read_table(path).to_pandas().drop_duplicates("record_id")
    t = t[(t.dtype == "uint8") & (t.channels == 1)]
    truth = {}
    for _, g in t.groupby(["height", "width"]):
        X = np.stack([np.frombuffer(b, np.uint8).astype(np.int16) for b in g.raw])
        ids = g.record_id.to_numpy()
        for i in range(len(X)):
            diff = np.abs(X[i + 1:] - X[i])
            mad = diff.mean(axis=1)
            for j in np.where((mad <= d) & (diff.sum(axis=1) > 0))[0]:
                a, b = sorted((int(ids[i]), int(ids[i + 1 + j])))
                truth[(a, b)] = float(mad[j])
    return truth


def test_near_pairs_have_no_false_pairs_and_high_recall(spark, medium):
    got = near_duplicate_pairs(metadata(spark, medium), records(spark, medium)).collect()
    truth = brute_force_pairs(f"{medium}/image_records.parquet")
    found = {(r["record_id_a"], r["record_id_b"]): r["mean_abs_diff"] for r in got}
    assert set(found) <= set(truth)
    assert all(abs(found[k] - truth[k]) < 1e-12 for k in found)
    assert len(found) >= 0.9 * len(truth)


def test_cross_split_groups_are_identical(spark, medium):
    rows = verify_duplicates(metadata(spark, medium), records(spark, medium)).collect()
    assert rows and all(r["identical"] and r["n_variants"] == 1 for r in rows)


def test_lookup_by_id_with_leading_zeros_and_unknown_ids(spark, small):
    meta = metadata(spark, small)
    some = meta.orderBy("image_id").first()
    padded = f"{some['split']}_{some['split_index']:07d}"
    ids = spark.createDataFrame([(some["image_id"],), (padded,), ("nosuch_00001",), ("bad",)], "image_id string")
    got = lookup_pixels(meta, records(spark, small), ids).collect()
    assert {r["image_id"] for r in got} == {some["image_id"], padded}
    raw = records(spark, small).where(F.col("record_id") == some["record_id"]).first()["raw"]
    assert all(r["raw"] == raw for r in got)


def test_near_pairs_with_a_changed_patch_are_found(spark):
    rng = np.random.default_rng(3)  # images made up for the test
    rows = []
    for i in range(60):
        image = rng.integers(90, 160, (28, 28)).astype(np.uint8)
        edited = image.copy()
        y, x = rng.integers(0, 23, 2)
        edited[y:y + 6, x:x + 6] -= 80
        rows += [(2 * i, bytearray(image.tobytes())), (2 * i + 1, bytearray(edited.tobytes()))]
    images = spark.createDataFrame(rows, "record_id long, raw binary")
    meta = images.select("record_id", F.lit("uint8").alias("dtype"), F.lit(1).alias("channels"), F.lit(28).alias("height"),
                         F.lit(28).alias("width"), F.sha1("raw").alias("pixel_sha1"))
    found = {(r.record_id_a, r.record_id_b) for r in near_duplicate_pairs(meta, images).collect()}
    assert found == {(2 * i, 2 * i + 1) for i in range(60)}


def brightened(image, size, y, x):
    """``image`` with a brighter patch, 3.6 grey levels away from it on average."""
    edited = image.copy()
    edited[y:y + size, x:x + size] += round(3.6 * image.size / size ** 2)
    return edited


def test_near_pairs_with_a_large_changed_patch_are_found(spark):
    rng = np.random.default_rng(4)  # images made up for the test
    rows = []
    for size in (10, 12, 14, 16):
        for y in range(29 - size):
            image = rng.integers(90, 160, (28, 28)).astype(np.uint8)
            edited = brightened(image, size, y, 5 * y % (29 - size))
            rows += [(len(rows), bytearray(image.tobytes())), (len(rows) + 1, bytearray(edited.tobytes()))]
    images = spark.createDataFrame(rows, "record_id long, raw binary")
    meta = images.select("record_id", F.lit("uint8").alias("dtype"), F.lit(1).alias("channels"), F.lit(28).alias("height"),
                         F.lit(28).alias("width"), F.sha1("raw").alias("pixel_sha1"))
    found = {(r.record_id_a, r.record_id_b) for r in near_duplicate_pairs(meta, images).collect()}
    assert found == {(i, i + 1) for i in range(0, len(rows), 2)}


def test_large_patches_at_all_places_leave_a_shared_key():
    image = np.random.default_rng(5).integers(90, 160, (28, 28)).astype(np.uint8)
    for size in (10, 12, 14, 16, 22):
        edited = np.stack([brightened(image, size, y, x) for y in range(29 - size) for x in range(29 - size)])
        own, near = edge_keys(image[None], 8.0)[0][0], edge_keys(edited, 8.0)[1]
        assert np.isin(near, own).any(axis=1).all()


def test_other_scans_of_the_same_view_share_hardly_any_key(spark):
    from pixaudit.operators import near_duplicates as near

    rng = np.random.default_rng(6)  # images made up for the test: one view, each time with other noise
    view = 120 + 60 * np.sin(np.arange(28) / 5)[:, None] * np.cos(np.arange(28) / 4)
    rows = [(i, bytearray(np.clip(view + rng.normal(0, 10, (28, 28)), 0, 255).astype(np.uint8).tobytes())) for i in range(400)]
    signature = near._signature_udf(near.GRID, near.PROJECTIONS, near.TABLES, near.WIDTH, 7, 8.0)
    keys = spark.createDataFrame(rows, "id long, raw binary").select(signature("raw", F.lit(28), F.lit(28)).alias("s")).select(F.explode("s.shared").alias("key"))
    pairs = keys.groupBy("key").count().agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]
    assert pairs < 400 * 399 / 2 / 20


def test_nearly_blank_images_of_different_brightness_share_hardly_any_key(spark):
    from pixaudit.operators import near_duplicates as near

    rng = np.random.default_rng(8)  # images made up for the test
    rows = [(i, bytearray((60 + i // 2 + rng.normal(0, 3, (28, 28))).astype(np.uint8).tobytes())) for i in range(300)]
    signature = near._signature_udf(near.GRID, near.PROJECTIONS, near.TABLES, near.WIDTH, 7, 8.0)
    keys = spark.createDataFrame(rows, "id long, raw binary").select("id", signature("raw", F.lit(28), F.lit(28)).alias("s")).select("id", F.explode("s.shared").alias("key"))
    pairs = keys.join(keys.withColumnRenamed("id", "other"), "key").where("id < other").select("id", "other").distinct()
    assert pairs.where("other - id > 32").count() == 0


def test_label_noise_reads_the_near_copies_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    pairs = spark.createDataFrame([(0, 1), (0, 2)], "record_id_a long, record_id_b long").mapInPandas(counted, "record_id_a long, record_id_b long")
    meta = spark.createDataFrame([(i, f"train_{i}", "train", int(i > 0), str(i)) for i in range(3)],
                                 "record_id long, image_id string, split string, label long, pixel_sha1 string")
    rows = {r.record_id: (r.majority_label, r.n_neighbors) for r in label_noise_candidates(pairs, meta).collect()}
    assert rows == {0: (1, 2), 1: (0, 1), 2: (0, 1)}
    assert read.value == 2
