"""The processing ledger: content-addressed merge, retries and recompute lists.

The ledger is keyed by content (SHA-256 of the pixels with shape and dtype).
Merges are joins and aggregations on that key; deliveries are reduced to one
row per delivery id on narrow columns before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixaudit.operators.feed import distinct_deliveries, with_delivery_checks
from pixaudit.operators.profile import profile_records

CONTENT_KEY = ["content_sha256", "height", "width", "channels", "dtype"]
CURRENT_VERSION = 3
MAX_ATTEMPTS = 3
LEDGER_OUTPUT = ["content_sha256", "height", "width", "channels", "dtype", "source_uris", "status", "attempts",
                 "pipeline_version"]


def version_recompute(ledger: DataFrame, current: int = CURRENT_VERSION) -> DataFrame:
    """OK entries made by an older pipeline version (content known), with their source count."""
    return ledger.where((F.col("status") == "ok") & (F.col("pipeline_version") < current)
                        & F.col("content_sha256").isNotNull()).select(
        "entry_id", "content_sha256", "pipeline_version", F.size("source_uris").cast("long").alias("n_sources"))


def keyed_deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery_id with its content key, URI, arrival and validity."""
    d = with_delivery_checks(feed).select(
        "delivery_id", "source_uri", "received_at", "reason",
        F.lower(F.sha2("pixels", 256)).alias("content_sha256"), "height", "width", "channels", "dtype")
    return distinct_deliveries(d, ["source_uri", "received_at", "reason", *CONTENT_KEY])


def retry_matches(ledger: DataFrame, deliveries: DataFrame, max_attempts: int = MAX_ATTEMPTS, tried: DataFrame | None = None) -> DataFrame:
    """Every delivery that matches a failed entry below the cap, one row per entry and delivery.

    ``tried`` lists the entries and deliveries of earlier attempts.  An entry
    whose matches are all among them is left out: it would only fail again.
    """
    failed = ledger.where((F.col("status") == "failed") & (F.col("attempts") < max_attempts))
    d = deliveries.withColumn("found", F.struct(*CONTENT_KEY))
    cols = ["entry_id", "attempts", "delivery_id", "received_at", "reason", "found"]
    by_content = failed.select("entry_id", "attempts", *CONTENT_KEY).where(F.col("content_sha256").isNotNull()).join(d, CONTENT_KEY)
    by_uri = failed.select("entry_id", "attempts", F.explode("source_uris").alias("source_uri")).join(d, "source_uri")
    matches = by_content.select(*cols).unionByName(by_uri.select(*cols)).dropDuplicates(["entry_id", "delivery_id"])
    if tried is None:
        return matches
    untried = matches.join(tried, ["entry_id", "delivery_id"], "left_anti").select("entry_id").distinct()
    return matches.join(untried, "entry_id", "left_semi")


def _retries(matches: DataFrame) -> DataFrame:
    """New state of the matched entries, and the content key of each one's latest valid match."""
    latest, valid = F.struct("received_at", "delivery_id"), F.col("reason").isNull()
    per = matches.groupBy("entry_id", "attempts").agg(
        F.max_by("reason", latest).alias("last_reason"), F.max(valid).alias("ok"),
        F.max_by("found", F.when(valid, latest)).alias("new_key"))
    return per.select(
        "entry_id", F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("failed")).alias("new_status"),
        F.when(~F.col("ok"), F.col("last_reason")).alias("new_error"),
        (F.col("attempts") + 1).cast("long").alias("new_attempts"), "new_key")


def retry_failed(ledger: DataFrame, feed: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Failed entries below the attempt cap that a delivery matches, with their new state.

    A delivery matches by content key or by any URI the entry lists.  Any
    valid match makes the entry ok; otherwise it stays failed with the reason
    of its latest matching delivery (by arrival, then delivery id).
    """
    return _retries(retry_matches(ledger, keyed_deliveries(feed), max_attempts)).drop("new_key")


RUN_COLUMNS = ["entry_id", *CONTENT_KEY, "source_uris", "status", "last_error", "attempts", "pipeline_version"]


def _complete_key() -> F.Column:
    return F.forall(F.array(*[F.col(c).isNotNull() for c in CONTENT_KEY]), lambda known: known)


def full_run(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """The whole ledger after one run over the deliveries (:func:`apply_deliveries`), with nothing tried before."""
    deliveries = keyed_deliveries(feed)
    return apply_deliveries(ledger, deliveries, retry_matches(ledger, deliveries))


def apply_deliveries(ledger: DataFrame, deliveries: DataFrame, matches: DataFrame, version: int = CURRENT_VERSION) -> DataFrame:
    """The whole ledger after one run over the deliveries.

    Failed entries with ``matches`` are retried and take the content of their
    latest valid match.  Valid content that no entry holds gets an entry
    without id.  Ok entries of equal content become one, the entry that was ok
    before first, and gain the addresses of its valid deliveries.  Ok entries
    of known content end at ``version``.  Everything else stays.
    """
    retried = F.col("new_status").isNotNull()
    tried = ledger.join(_retries(matches), "entry_id", "left").select(
        "entry_id", (F.col("status") == "ok").alias("was_ok"),
        *[F.when(F.col("new_status") == "ok", F.col(f"new_key.{c}")).otherwise(F.col(c)).alias(c) for c in CONTENT_KEY],
        "source_uris", F.coalesce("new_status", "status").alias("status"),
        F.when(retried, F.col("new_error")).otherwise(F.col("last_error")).alias("last_error"),
        F.coalesce("new_attempts", "attempts").alias("attempts"), "pipeline_version")
    incoming = deliveries.where("reason IS NULL").groupBy(*CONTENT_KEY).agg(F.collect_set("source_uri").alias("new_uris"))
    fresh = incoming.join(tried.select(*CONTENT_KEY), CONTENT_KEY, "left_anti").select(
        F.lit(None).cast("long").alias("entry_id"), F.lit(False).alias("was_ok"), *CONTENT_KEY,
        F.array().cast("array<string>").alias("source_uris"), F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("last_error"), F.lit(1).cast("long").alias("attempts"),
        F.lit(0).cast("long").alias("pipeline_version"))
    entries = tried.unionByName(fresh)

    by_content = (F.col("status") == "ok") & _complete_key()
    kept = ["entry_id", "status", "last_error", "attempts", "pipeline_version"]
    merged = (entries.where(by_content).groupBy(*CONTENT_KEY)
              .agg(F.min_by(F.struct(*kept), F.struct(~F.col("was_ok"), F.col("entry_id"))).alias("e"),
                   F.flatten(F.collect_list("source_uris")).alias("uris"))
              .join(incoming, CONTENT_KEY, "left")
              .select(*[f"e.{c}" for c in kept], *CONTENT_KEY,
                      F.concat("uris", F.coalesce("new_uris", F.array())).alias("source_uris")))
    rows = merged.unionByName(entries.where(~F.coalesce(by_content, F.lit(False))).drop("was_ok"))
    ok = F.col("status") == "ok"
    return rows.withColumn("source_uris", F.array_sort(F.array_distinct("source_uris"))) \
        .withColumn("last_error", F.when(~ok, F.col("last_error"))) \
        .withColumn("pipeline_version", F.when(ok & F.col("content_sha256").isNotNull(), F.greatest("pipeline_version", F.lit(version)))
                    .otherwise(F.col("pipeline_version")).cast("long")).select(*RUN_COLUMNS)


def known_content(ledger: DataFrame) -> DataFrame:
    """The ok entries whose content is known."""
    return ledger.where((F.col("status") == "ok") & _complete_key())


def content_metadata(contents: DataFrame, deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Image statistics of those ``contents`` that a valid delivery holds.

    One delivery stands for each content; the others' pixels are never decoded.
    """
    chosen = deliveries.where("reason IS NULL").join(contents.select(*CONTENT_KEY), CONTENT_KEY) \
        .groupBy(*CONTENT_KEY).agg(F.min("delivery_id").alias("delivery_id")).select("delivery_id", "content_sha256")
    images = feed.select("delivery_id", "height", "width", "channels", "dtype", "pixels").join(chosen, "delivery_id")
    return profile_records(images, "pixels").dropDuplicates(["delivery_id"]).select(
        *CONTENT_KEY, "mean_intensity", "std_intensity", "min_intensity", "max_intensity", "median_intensity", "frac_black",
        "frac_white", "pixel_sha1")


def new_content_metadata(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Image statistics of the content that a run over the deliveries makes ok, and of no other."""
    fresh = known_content(full_run(ledger, feed)).join(known_content(ledger).select(*CONTENT_KEY), CONTENT_KEY, "left_anti")
    return content_metadata(fresh, keyed_deliveries(feed), feed)


def merge_ledger(ledger: DataFrame, feed: DataFrame, version: int = CURRENT_VERSION,
                 max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The whole ledger after merging valid deliveries by content key, one row per key.

    Known ok content keeps its fields and gains the delivery URIs; new content
    and failed entries below the cap become ok at ``version`` with one more
    attempt; failed entries at the cap, and failed entries no delivery
    matches, stay as they were.  Rerunning on the merged ledger with the same
    deliveries changes nothing.
    """
    d = keyed_deliveries(feed).where(F.col("reason").isNull() & F.col("content_sha256").isNotNull())
    incoming = d.groupBy(*CONTENT_KEY).agg(F.collect_set("source_uri").alias("new_uris"))
    keyed = ledger.where(F.col("content_sha256").isNotNull())
    entries = keyed.groupBy(*CONTENT_KEY).agg(
        F.max(F.col("status") == "ok").alias("has_ok"),
        F.max_by(F.struct("status", "source_uris", "attempts", "pipeline_version", "last_error"),
                 F.struct((F.col("status") == "ok").alias("ok"), F.col("updated_at"), F.col("entry_id")))
        .alias("e"))
    j = entries.join(incoming, CONTENT_KEY, "full_outer")
    known_ok = F.coalesce(F.col("has_ok"), F.lit(False))
    in_ledger = F.col("e").isNotNull()
    touched = F.col("new_uris").isNotNull()
    becomes_ok = ~known_ok & touched & (~in_ledger | (F.col("e.attempts") < max_attempts))
    uris = F.array_sort(F.array_distinct(F.concat(F.coalesce(F.col("e.source_uris"), F.array()),
                                                  F.coalesce(F.col("new_uris"), F.array()))))
    return j.select(
        *CONTENT_KEY,
        F.when((known_ok & touched) | becomes_ok, uris).otherwise(F.col("e.source_uris")).alias("source_uris"),
        F.when(known_ok | becomes_ok, F.lit("ok")).otherwise(F.col("e.status")).alias("status"),
        F.when(becomes_ok, F.coalesce(F.col("e.attempts"), F.lit(0)) + 1).otherwise(F.col("e.attempts"))
        .cast("long").alias("attempts"),
        F.when(becomes_ok, F.lit(version)).otherwise(F.col("e.pipeline_version")).cast("long")
        .alias("pipeline_version"),
        F.when(known_ok | becomes_ok, F.lit(None).cast("string")).otherwise(F.col("e.last_error"))
        .alias("last_error"),
    )


def incremental_ingest(ledger: DataFrame, feed: DataFrame, version: int = CURRENT_VERSION,
                       max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The ok part of the ledger after the merge (see :func:`merge_ledger`)."""
    return merge_ledger(ledger, feed, version, max_attempts).where(F.col("status") == "ok").select(*LEDGER_OUTPUT)


def mark_recomputed(ledger: DataFrame, recomputed: DataFrame, current: int = CURRENT_VERSION,
                    now=None) -> DataFrame:
    """The ledger with ``pipeline_version`` set to ``current`` for the recomputed entries only."""
    now = now if now is not None else F.current_timestamp()
    done = recomputed.select("entry_id").distinct().withColumn("_done", F.lit(True))
    j = ledger.join(done, "entry_id", "left")
    flag = F.coalesce(F.col("_done"), F.lit(False))
    return j.select(*[F.when(flag, F.lit(current).cast("long")).otherwise(F.col(c)).alias(c)
                      if c == "pipeline_version" else
                      F.when(flag, now).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
                      for c in ledger.columns])
