"""Fault injection: each failing branch of the data checks, on metadata built from real rows."""

import pytest
from pyspark.sql import functions as F

from pixaudit.operators import checks, outliers
from pixaudit.plans.inputs import metadata


@pytest.fixture(scope="module")
def meta(spark, small):
    return metadata(spark, small).cache()


def status(df):
    return df.first()["status"]


def test_label_seven_fails_and_is_unknown(meta):
    bad = meta.withColumn("label", F.when(F.col("split_index") == 0, F.lit(7)).otherwise(F.col("label")))
    row = checks.check_labels(bad).first()
    assert row["status"] == "FAIL" and "observed [0, 1, 7]" in row["detail"]
    from pixaudit.functions.labels import label_name
    assert bad.where("label = 7").select(label_name("label").alias("n")).first()["n"] == "unknown"


def test_split_with_one_class_fails(meta):
    bad = meta.where(~((F.col("split") == "val") & (F.col("label") == 0)))
    row = checks.check_labels(bad).first()
    assert row["status"] == "FAIL" and "splits missing a class: ['val']" in row["detail"]


def test_split_counts_missing_rows_and_extra_split(meta):
    counts = {r["split"]: r["count"] for r in meta.groupBy("split").count().collect()}
    assert status(checks.check_split_counts(meta, counts)) == "PASS"
    fewer = meta.where(F.col("split_index") > 0)
    assert status(checks.check_split_counts(fewer, counts)) == "FAIL"
    extra = meta.withColumn("split", F.when(F.col("split_index") == 1, F.lit("holdout")).otherwise(F.col("split")))
    row = checks.check_split_counts(extra, counts).first()
    assert row["status"] == "FAIL" and "unexpected splits: ['holdout']" in row["detail"]


def clean(meta):
    return meta.where((F.col("dtype") == "uint8") & (F.col("max_intensity") <= 255)
                      & F.col("frac_white").isNotNull() & ~F.isnan("mean_intensity"))


def test_clean_metadata_passes_missing_or_invalid(meta):
    row = checks.check_missing_invalid(clean(meta)).first()
    assert row["status"] == "PASS", row["detail"]


@pytest.mark.parametrize("fault", ["nan_mean", "max_300", "negative_sd", "repeated_id", "float_dtype"])
def test_missing_or_invalid_faults(meta, fault):
    m = clean(meta)
    first = F.col("split_index") == 0
    if fault == "nan_mean":
        m = m.withColumn("mean_intensity", F.when(first, F.lit(float("nan"))).otherwise(F.col("mean_intensity")))
    elif fault == "max_300":
        m = m.withColumn("max_intensity", F.when(first, F.lit(300)).otherwise(F.col("max_intensity")))
    elif fault == "negative_sd":
        m = m.withColumn("std_intensity", F.when(first, F.lit(-1.0)).otherwise(F.col("std_intensity")))
    elif fault == "repeated_id":
        m = m.unionByName(m.where(first))
    else:
        m = m.withColumn("dtype", F.when(first, F.lit("float32")).otherwise(F.col("dtype")))
    assert status(checks.check_missing_invalid(m)) == "FAIL"


def test_missing_column_is_reported_not_raised(meta):
    m = meta.drop("std_intensity")
    assert [r["missing_column"] for r in checks.check_required_columns(m).collect()] == ["std_intensity"]
    assert status(checks.check_missing_invalid(m)) == "FAIL"


def test_geometry_check(meta):
    ok = meta.where((F.col("height") == 28) & (F.col("width") == 28) & (F.col("channels") == 1))
    assert status(checks.check_image_geometry(ok)) == "PASS"
    assert status(checks.check_image_geometry(ok.withColumn("channels", F.lit(3)))) == "FAIL"


def test_mad_of_zero_flags_nothing(meta):
    flat = meta.withColumn("mean_intensity", F.lit(100.0)).withColumn("std_intensity", F.lit(10.0))
    assert outliers.flag_outliers(outliers.robust_zscores(flat)).count() == 0


def test_gate_blocks_on_fail_and_allows_warn(spark):
    res = spark.createDataFrame([(1, "a", "PASS", ""), (2, "b", "WARN", ""), (3, "c", "FAIL", "")],
                                "ordinal long, check string, status string, detail string")
    g = checks.quality_gate(res).first()
    assert (g["n_fail"], g["n_warn"], g["export_allowed"], g["failed_checks"]) == (1, 1, False, ["c"])
    g = checks.quality_gate(res.where("status != 'FAIL'")).first()
    assert g["export_allowed"] is True
    with pytest.raises(checks.QualityGateFailed):
        checks.raise_on_fail(res)


def test_key_enforcement(meta):
    checks.enforce_key(meta, "image_id")
    with pytest.raises(checks.KeyViolation):
        checks.enforce_key(meta.unionByName(meta.limit(1)), "image_id")


def test_suite_order_and_warn_only_checks(meta):
    rows = checks.quality_check_suite(meta).orderBy("ordinal").collect()
    assert [r["check"] for r in rows] == checks.SUITE_ORDER
    assert rows[4]["status"] in ("PASS", "WARN") and rows[5]["status"] in ("PASS", "WARN")
