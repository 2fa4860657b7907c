"""Data-quality checks over the image metadata.

Each check is one aggregation that returns a one-row ``(check, status,
detail)`` DataFrame; only that row ever reaches the driver.  The suite runs
six of them in a fixed order, and the gate turns the suite into an
export decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.numeric import is_finite, is_missing
from pixaudit.functions.quantiles import exact_quantile_values

# Image counts per split published with the original chest X-ray dataset, in report order.
EXPECTED_SPLIT_COUNTS = {"train": 4708, "val": 524, "test": 624}
# Expected image geometry (height, width); a trailing channel of 1 is allowed.
EXPECTED_SHAPE = (28, 28)
VALID_LABELS = (0, 1)
# Columns the value checks read; their absence is reported, not raised.
REQUIRED_COLUMNS = ["image_id", "split", "label", "width", "height", "mean_intensity", "std_intensity",
                    "min_intensity", "max_intensity"]
# Columns of the stored metadata whose values must never be missing.
PROFILED_COLUMNS = [
    "image_id", "split", "split_index", "label", "label_name", "width", "height", "channels", "dtype",
    "mean_intensity", "std_intensity", "min_intensity", "max_intensity", "median_intensity",
    "frac_black", "frac_white", "pixel_sha1", "source_file", "record_id",
]
REPEATED_ID_ROW = "__repeated_image_id__"
SUITE_ORDER = ["split_counts", "label_values", "image_dimensions", "missing_or_invalid", "low_variance",
               "exact_duplicates"]
CHECK_SCHEMA = "check string, status string, detail string"


def _row(df: DataFrame, check: str, passed, detail, warn_only: bool = False) -> DataFrame:
    """The one-row result of a check from a one-row aggregate."""
    status = F.when(passed, F.lit("PASS")).otherwise(F.lit("WARN" if warn_only else "FAIL"))
    return df.select(F.lit(check).alias("check"), status.alias("status"), detail.alias("detail"))


def _quoted_sorted(values) -> F.Column:
    return F.array_join(F.transform(F.array_sort(values), lambda s: F.concat(F.lit("'"), s, F.lit("'"))), ", ")


def check_split_counts(meta: DataFrame, expected: dict[str, int] | None = None) -> DataFrame:
    """FAIL unless images per split equal ``expected`` exactly; missing and extra splits fail."""
    expected = expected if expected is not None else EXPECTED_SPLIT_COUNTS
    spark = meta.sparkSession
    observed = meta.groupBy("split").agg(F.count("*").alias("observed"))
    wanted = spark.createDataFrame([(i, s, int(n)) for i, (s, n) in enumerate(expected.items())],
                                   "ord int, split string, expected long")
    both = wanted.join(observed, "split", "full_outer")
    listed = F.col("ord").isNotNull()
    part = F.format_string("%s=%d (expected %d)", F.col("split"), F.coalesce(F.col("observed"), F.lit(0)),
                           F.col("expected"))
    agg = both.agg(
        F.bool_and(F.when(listed, F.coalesce(F.col("observed"), F.lit(0)) == F.col("expected"))
                   .otherwise(F.lit(False))).alias("ok"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(listed, F.struct("ord", part.alias("t"))))),
                                 lambda x: x["t"]), ", ").alias("listed"),
        F.collect_list(F.when(~listed, F.col("split"))).alias("extra"),
    )
    detail = F.concat(F.col("listed"), F.when(F.size("extra") > 0, F.concat(
        F.lit("; unexpected splits: ["), _quoted_sorted(F.col("extra")), F.lit("]"))).otherwise(F.lit("")))
    return _row(agg, "split_counts", F.coalesce(F.col("ok"), F.lit(True)), detail)


def check_labels(meta: DataFrame, valid: tuple[int, ...] = VALID_LABELS) -> DataFrame:
    """FAIL on a label outside ``valid`` or a split with fewer than two distinct labels."""
    bad = F.col("label").isNull() | ~F.col("label").isin(*valid)
    per_split = meta.groupBy("split").agg(F.count_if(bad).alias("bad"),
                                          F.count_distinct("label").alias("n_labels"),
                                          F.collect_set("label").alias("labels"))
    agg = per_split.agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("observed"),
        F.collect_list(F.when(F.col("n_labels") < 2, F.col("split"))).alias("thin"),
    )
    detail = F.concat(
        F.format_string("%d rows with labels outside [%s]; observed [", F.col("bad"),
                        F.lit(", ".join(str(v) for v in valid))),
        F.array_join(F.transform("observed", lambda x: x.cast("string")), ", "), F.lit("]"),
        F.when(F.size("thin") > 0, F.concat(F.lit("; splits missing a class: ["), _quoted_sorted(F.col("thin")),
                                            F.lit("]"))).otherwise(F.lit("")))
    return _row(agg, "label_values", (F.col("bad") == 0) & (F.size("thin") == 0), detail)


def check_image_geometry(meta: DataFrame, shape: tuple[int, int] = EXPECTED_SHAPE) -> DataFrame:
    """FAIL unless every image is ``shape`` with one channel (the metadata form of the check)."""
    h, w = shape
    off = ~F.coalesce((F.col("height") == h) & (F.col("width") == w) & (F.col("channels") == 1), F.lit(False))
    shapes = meta.where(off).groupBy("split", "height", "width", "channels").agg(F.count("*").alias("n"))
    text = F.format_string("%s: (%d, %d, %d) x %d", F.col("split"), F.col("height"), F.col("width"),
                           F.col("channels"), F.col("n"))
    agg = shapes.agg(F.count("*").alias("k"),
                     F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "height", "width",
                                                                                   "channels", text.alias("t")))),
                                              lambda x: x["t"]), "; ").alias("offenders"))
    detail = F.when(F.col("k") == 0, F.lit(f"all images {w}x{h}, 1 channel")).otherwise(F.col("offenders"))
    return _row(agg, "image_dimensions", F.col("k") == 0, detail)


def check_required_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """One row per required column absent from ``df``'s schema (exact names)."""
    missing = [c for c in (required or REQUIRED_COLUMNS) if c not in df.columns]
    return df.sparkSession.createDataFrame([(c,) for c in missing], "missing_column string")


def null_and_key_profile(meta: DataFrame, columns: list[str] | None = None, key: str = "image_id") -> DataFrame:
    """NULL (or NaN for doubles) count per column, and rows beyond the first per ``key``."""
    types = dict(meta.dtypes)
    cols = [c for c in (columns or PROFILED_COLUMNS) if c in types]

    def missing(c: str):
        return F.count_if(is_missing(c) if types[c] in ("double", "float") else F.col(c).isNull())

    agg = meta.agg(*[missing(c).alias(c) for c in cols],
                   (F.count("*") - F.count_distinct(F.col(key))).alias(REPEATED_ID_ROW))
    names = [*cols, REPEATED_ID_ROW]
    long = agg.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                   F.col(f"`{c}`").cast("long").alias("n_missing"))
                                          for c in names])).alias("r"))
    return long.select("r.column_name", "r.n_missing")


def value_rule_counts(meta: DataFrame) -> DataFrame:
    """Rows breaking each value rule of the intensity statistics, one row per rule."""
    mean, sd, lo, hi = (F.col(c) for c in ("mean_intensity", "std_intensity", "min_intensity", "max_intensity"))
    rules = {
        "non_finite": ~(is_finite(mean) & is_finite(sd) & is_finite(lo) & is_finite(hi)),
        "below_zero": F.coalesce(lo < 0, F.lit(False)),
        "above_255": F.coalesce(hi > 255, F.lit(False)),
        "order": ~F.coalesce((lo <= mean) & (mean <= hi) & ~F.isnan(mean), F.lit(False)),
        "negative_sd": F.coalesce((sd < 0) & ~F.isnan(sd), F.lit(False)),
    }
    agg = meta.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])
    return agg.select(F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("n_rows"))
                                          for n in rules])).alias("r")).select("r.rule", "r.n_rows")


def check_missing_invalid(meta: DataFrame, dtype: str = "uint8", key: str = "image_id") -> DataFrame:
    """FAIL on a missing column, a NULL or NaN value, a repeated id, a broken value rule or a non-uint8 dtype."""
    spark = meta.sparkSession
    missing_cols = [c for c in REQUIRED_COLUMNS if c not in meta.columns]
    if missing_cols:
        text = "missing columns: " + ", ".join(missing_cols)
        return spark.createDataFrame([("missing_or_invalid", "FAIL", text)], CHECK_SCHEMA)
    nulls = null_and_key_profile(meta, key=key)
    null_part = nulls.agg(
        F.array_sort(F.collect_list(F.when((F.col("column_name") != REPEATED_ID_ROW) & (F.col("n_missing") > 0),
                                           F.format_string("%s=%d", "column_name", "n_missing")))).alias("cols"),
        F.max(F.when(F.col("column_name") == REPEATED_ID_ROW, F.col("n_missing"))).alias("repeated"))
    rules = value_rule_counts(meta).agg(F.collect_list(F.when(F.col("n_rows") > 0, F.format_string(
        "%d rows break %s", "n_rows", "rule"))).alias("rules"))
    dtypes = meta.agg(F.count_if(F.coalesce(F.col("dtype") != dtype, F.lit(True))).alias("bad_dtype"),
                      F.array_join(F.array_sort(F.collect_set(F.when(F.col("dtype") != dtype, F.col("dtype")))), ", ")
                      .alias("dtypes"))
    parts = null_part.crossJoin(rules).crossJoin(dtypes)
    problems = F.concat(
        F.when(F.size("cols") > 0, F.array(F.concat(F.lit("null or NaN values: "), F.array_join("cols", ", "))))
        .otherwise(F.array()),
        F.when(F.col("repeated") > 0, F.array(F.format_string("%d repeated %s", "repeated", F.lit(key))))
        .otherwise(F.array()),
        F.col("rules"),
        F.when(F.col("bad_dtype") > 0, F.array(F.format_string("%d images not %s (%s)", "bad_dtype",
                                                                F.lit(dtype), "dtypes"))).otherwise(F.array()),
    )
    with_problems = parts.select(problems.alias("p"))
    detail = F.when(F.size("p") == 0, F.lit("no nulls, non-finite, out-of-range or inconsistent values")) \
        .otherwise(F.array_join("p", "; "))
    return _row(with_problems, "missing_or_invalid", F.size("p") == 0, detail)


def low_variance_threshold(meta: DataFrame, column: str = "std_intensity", k: float = 1.5) -> DataFrame:
    """One row: the lower Tukey fence ``Q1 - k * IQR`` of ``column`` (exact quartiles, NULL without values)."""
    q1, q3 = exact_quantile_values(meta, column, [0.25, 0.75])
    threshold = None if q1 is None else q1 - k * (q3 - q1)
    return meta.sparkSession.createDataFrame([(threshold,)], "threshold double")


def find_low_variance(meta: DataFrame, column: str = "std_intensity", k: float = 1.5) -> DataFrame:
    """Images strictly below the lower fence of ``column``, lowest first, with the threshold."""
    fence = low_variance_threshold(meta, column, k)
    low = meta.crossJoin(F.broadcast(fence)).where(F.col(column) < F.col("threshold"))
    return low.select("image_id", "split", "label", "mean_intensity", "std_intensity", "threshold") \
        .orderBy(column, "image_id")


def check_low_variance(meta: DataFrame, column: str = "std_intensity", k: float = 1.5) -> DataFrame:
    """WARN when some image lies below the lower fence."""
    fence = low_variance_threshold(meta, column, k)
    agg = meta.crossJoin(F.broadcast(fence)).agg(
        F.first("threshold").alias("t"), F.count_if(F.col(column) < F.col("threshold")).alias("n"),
        F.min(F.when(~is_missing(column), F.col(column))).alias("lowest"))
    detail = F.format_string("contrast below %2$.2f, the lower Tukey fence: %1$d images, down to %3$.2f",
                             F.col("n"), F.col("t"), F.col("lowest"))
    return _row(agg, "low_variance", F.col("n") == 0, detail, warn_only=True)


def check_exact_duplicates(meta: DataFrame) -> DataFrame:
    """WARN when two images share a pixel hash."""
    from pixaudit.operators.duplicates import duplicate_summary

    s = duplicate_summary(meta)
    detail = F.format_string("byte-identical pixels: %d groups with %d images in all, of which %d groups "
                             "reach over several splits and %d disagree on the label",
                             "n_groups", "n_images", "n_cross_split", "n_label_conflicts")
    return _row(s, "exact_duplicates", F.col("n_groups") == 0, detail, warn_only=True)


def quality_check_suite(meta: DataFrame, expected: dict[str, int] | None = None,
                        shape: tuple[int, int] = EXPECTED_SHAPE, dimensions: DataFrame | None = None) -> DataFrame:
    """The six checks in fixed order with ``ordinal`` 1-6.

    ``dimensions`` replaces the metadata form of the geometry check, as when
    the build job checks the raw array shapes of the archives.
    """
    checks = [
        check_split_counts(meta, expected),
        check_labels(meta),
        dimensions if dimensions is not None else check_image_geometry(meta, shape),
        check_missing_invalid(meta),
        check_low_variance(meta),
        check_exact_duplicates(meta),
    ]
    out = None
    for i, c in enumerate(checks, start=1):
        c = c.select(F.lit(i).cast("long").alias("ordinal"), "check", "status", "detail")
        out = c if out is None else out.unionByName(c)
    return out


def quality_gate(results: DataFrame) -> DataFrame:
    """One row: FAIL and WARN counts, whether export may run, and the failed checks in order."""
    return results.agg(
        F.count_if(F.col("status") == "FAIL").alias("n_fail"),
        F.count_if(F.col("status") == "WARN").alias("n_warn"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("status") == "FAIL", F.struct("ordinal", "check")))),
                    lambda x: x["check"]).alias("failed_checks"),
    ).select("n_fail", "n_warn", (F.col("n_fail") == 0).alias("export_allowed"), "failed_checks")


def repeated_keys(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Key values occurring more than once, with their row counts (map-side combined)."""
    return df.groupBy(key).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)


class KeyViolation(RuntimeError):
    """Raised when a table's key repeats or is NULL."""


def enforce_key(df: DataFrame, key: str) -> None:
    """Raise :class:`KeyViolation` when ``key`` is NULL or repeats in ``df``."""
    bad = df.groupBy(key).agg(F.count("*").alias("n")).where((F.col("n") > 1) | F.col(key).isNull())
    row = bad.agg(F.count("*").alias("k")).first()
    if row["k"]:
        raise KeyViolation(f"{row['k']} values of {key} repeat or are NULL")


class QualityGateFailed(RuntimeError):
    """Raised when a check FAILs and export must not run."""


def raise_on_fail(results: DataFrame) -> None:
    """Raise :class:`QualityGateFailed` if any check FAILed."""
    gate = quality_gate(results).first()
    if not gate["export_allowed"]:
        raise QualityGateFailed("failed checks: " + ", ".join(gate["failed_checks"]))


