"""Near-copy leakage and label-noise candidates against a direct computation on small rows."""

from pixaudit.operators.near_duplicates import label_noise_candidates, near_duplicate_leakage


def test_label_noise_and_leakage(spark):
    # Rows made up for the test: hash h1 holds three copies, one with a different label; 4 and 5 are near copies.
    meta = spark.createDataFrame(
        [(1, "train_00000", "train", 1, "h1"), (2, "train_00001", "train", 1, "h1"), (3, "val_00000", "val", 0, "h1"),
         (4, "train_00002", "train", 0, "h2"), (5, "test_00000", "test", 1, "h3"), (6, "test_00001", "test", 7, "h4")],
        "record_id long, image_id string, split string, label long, pixel_sha1 string")
    pairs = spark.createDataFrame([(4, 5, 1.5), (1, 6, 2.0)], "record_id_a long, record_id_b long, mean_abs_diff double")
    got = {r["record_id"]: r for r in label_noise_candidates(pairs, meta).collect()}
    assert set(got) == {3, 4, 5}  # 4 and 5 disagree with their only neighbour, each other
    assert got[4]["majority_label"] == 1 and got[5]["majority_label"] == 0
    assert (got[3]["majority_label"], got[3]["n_neighbors"], got[3]["n_agree"], got[3]["n_majority"]) == (1, 2, 0, 2)
    leak = near_duplicate_leakage(pairs, meta).collect()
    assert {(r["record_id_a"], r["record_id_b"]) for r in leak} == {(4, 5), (1, 6)}
