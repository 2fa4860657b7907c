"""Rules and batch reports for incoming image deliveries.

Delivery validity is a column expression, so the same rule runs in batch
reports and in the streaming jobs.  Reports deduplicate deliveries on narrow
columns (a digest stands in for the payload), so repeated deliveries never
shuffle pixel bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.functions.numeric import ratio
from pixaudit.functions.pixels import ITEM_SIZE
from pixaudit.functions.quantiles import exact_quantiles

KNOWN_DTYPES = list(ITEM_SIZE)
UNKNOWN_SITE = "(unknown)"
DAY_SECONDS = 86_400


def item_size(dtype: str = "dtype") -> F.Column:
    """Bytes per value of a supported dtype, NULL otherwise."""
    expr = None
    for name, size in ITEM_SIZE.items():
        expr = (F.when(F.col(dtype) == name, F.lit(size)) if expr is None
                else expr.when(F.col(dtype) == name, F.lit(size)))
    return expr


def with_delivery_checks(feed: DataFrame) -> DataFrame:
    """Add ``expected_bytes``, ``actual_bytes`` and ``reason`` (the first broken rule, NULL if valid).

    Rules in order: missing_payload (pixels NULL), unknown_dtype (dtype NULL or
    not uint8/uint16/float32), length_mismatch (bytes differ from
    height*width*channels*item size), bad_label (label not NULL, 0 or 1).
    """
    expected = (F.col("height") * F.col("width") * F.col("channels") * item_size()).cast("long")
    actual = F.length("pixels").cast("long")
    reason = (F.when(F.col("pixels").isNull(), F.lit("missing_payload"))
              .when(F.col("dtype").isNull() | ~F.col("dtype").isin(*KNOWN_DTYPES), F.lit("unknown_dtype"))
              .when(F.coalesce(actual != expected, F.lit(True)), F.lit("length_mismatch"))
              .when(F.col("label").isNotNull() & ~F.col("label").isin(0, 1), F.lit("bad_label")))
    return feed.withColumn("expected_bytes", expected).withColumn("actual_bytes", actual) \
        .withColumn("reason", reason)


def distinct_deliveries(feed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per delivery_id over ``columns`` (rows repeated whole are copies)."""
    return feed.select("delivery_id", *[c for c in columns if c != "delivery_id"]).dropDuplicates(["delivery_id"])


def quarantine(feed: DataFrame) -> DataFrame:
    """Invalid deliveries, each once, with the first broken rule."""
    checked = with_delivery_checks(feed).where(F.col("reason").isNotNull())
    cols = ["delivery_id", "source_uri", "site_code", "received_at", "reason", "expected_bytes", "actual_bytes"]
    return distinct_deliveries(checked, cols).select(*cols)


def valid_deliveries(feed: DataFrame) -> DataFrame:
    """Valid deliveries (all columns), repeats not yet removed."""
    return with_delivery_checks(feed).where(F.col("reason").isNull())


def feed_redeliveries(feed: DataFrame) -> DataFrame:
    """Objects delivered under two or more delivery ids, with first and last arrival and content agreement.

    Payloads are compared by SHA-256 and length; NULL payloads equal each other only.
    """
    d = distinct_deliveries(feed.select("delivery_id", "source_uri", "received_at",
                                        F.sha2("pixels", 256).alias("digest"), F.length("pixels").alias("nbytes")),
                            ["source_uri", "received_at", "digest", "nbytes"])
    g = d.groupBy("source_uri").agg(
        F.count("*").alias("n_deliveries"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"), F.count_if(F.col("digest").isNull()).alias("_nulls"),
        F.count_distinct("digest", "nbytes").alias("_variants"))
    same = (F.col("_nulls") == F.col("n_deliveries")) | ((F.col("_nulls") == 0) & (F.col("_variants") == 1))
    return g.where(F.col("n_deliveries") >= 2).select("source_uri", "n_deliveries", "first_received",
                                                      "last_received", same.alias("same_content"))


def feed_known_content(feed: DataFrame, meta: DataFrame) -> DataFrame:
    """(delivery, record) pairs whose pixels are byte-identical with equal geometry and dtype.

    Pixels are matched by SHA-1 on both sides, so the join shuffles digests.
    """
    keys = ["pixel_sha1", "height", "width", "channels", "dtype"]
    d = distinct_deliveries(
        feed.where(F.col("pixels").isNotNull()).select("delivery_id", F.sha1("pixels").alias("pixel_sha1"),
                                                        "height", "width", "channels", "dtype",
                                                        F.col("label").alias("delivery_label")),
        [*keys, "delivery_label"])
    r = meta.select("record_id", "split", F.col("label").alias("record_label"), *keys)
    return d.join(r, keys).select("delivery_id", "record_id", "split", "record_label", "delivery_label")


def site_feed_summary(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Deliveries and invalid share per site, registered or not."""
    d = distinct_deliveries(with_delivery_checks(feed).select("delivery_id", "site_code", "reason"),
                            ["site_code", "reason"])
    per = d.groupBy("site_code").agg(F.count("*").alias("n_deliveries"),
                                     F.count_if(F.col("reason").isNotNull()).alias("n_invalid"))
    reg = registry.select("site_code", F.regexp_replace("site_name", r"(?U)^\s+|\s+\z", "").alias("site_name"), "active")
    j = reg.join(per, "site_code", "full_outer")
    n = F.coalesce(F.col("n_deliveries"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("n_invalid"), F.lit(0)).cast("long")
    return j.select("site_code", "site_name", "active", n.alias("n_deliveries"), bad.alias("n_invalid"),
                    ratio(bad, n).alias("invalid_share"))


def late_arrival_report(feed: DataFrame, late_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per site: deliveries with a known acquisition time, how many arrive late, and lag statistics."""
    d = distinct_deliveries(feed.where(F.col("acquired_at").isNotNull())
                            .select("delivery_id", "site_code", "acquired_at", "received_at"),
                            ["site_code", "acquired_at", "received_at"])
    lag = (F.unix_micros("received_at") - F.unix_micros("acquired_at")) / F.lit(1e6)
    d = d.withColumn("lag", lag)
    counts = d.groupBy("site_code").agg(
        F.count("*").alias("n"), F.count_if(F.col("lag") > late_seconds).alias("n_late"),
        F.floor(F.max("lag")).cast("long").alias("max_lag_s"))
    medians = exact_quantiles(d, "lag", [0.5], ["site_code"]).select("site_code", F.col("q0").alias("median_lag_s"))
    return counts.join(medians, "site_code", "left").select("site_code", "n", "n_late", "median_lag_s", "max_lag_s")
