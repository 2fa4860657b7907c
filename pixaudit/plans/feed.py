"""Feed, ledger and site jobs over incoming deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixaudit.operators import drift, harmonise
from pixaudit.operators import feed as Fd
from pixaudit.operators import ledger as L
from pixaudit.operators import sites as S
from pixaudit.plans.inputs import metadata
from pixaudit.plans.stored_ledger import StoredLedger
from pixaudit.session import run_dir
from pixaudit.sources.tables import read_table
from pixaudit.streaming import feed as stream


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scan_feed")


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries streamed into the partitioned ingest table."""
    return stream.feed_stream_ingest(spark, data_dir)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid deliveries streamed into the quarantine table."""
    return stream.feed_quarantine(spark, data_dir)


def feed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-site, per-day delivery volume."""
    return stream.feed_daily_volume(spark, data_dir)


def site_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-site, per-acquisition-week drift figures."""
    return stream.site_drift_weekly(spark, data_dir)


def feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects delivered under more than one delivery id."""
    return Fd.feed_redeliveries(_feed(spark, data_dir))


def feed_known_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose pixels already exist in the labelled dataset."""
    return Fd.feed_known_content(_feed(spark, data_dir), metadata(spark, data_dir))


def site_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and invalid share per registered or unknown site."""
    return Fd.site_feed_summary(_feed(spark, data_dir), read_table(spark, data_dir, "site_registry"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lag per site."""
    return Fd.late_arrival_report(_feed(spark, data_dir))


def ledger_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ok ledger after merging valid deliveries by content."""
    return L.incremental_ingest(read_table(spark, data_dir, "image_ledger"), _feed(spark, data_dir))


def ledger_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed ledger entries retried by matching deliveries."""
    return L.retry_failed(read_table(spark, data_dir, "image_ledger"), _feed(spark, data_dir))


def ledger_version_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ok ledger entries made by an older pipeline version."""
    return L.version_recompute(read_table(spark, data_dir, "image_ledger"))


def ledger_full_run(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The whole ledger after one run over the deliveries.

    The ledger is stored under ``location`` (default: a fresh folder) and
    starts from ``image_ledger``.  Later runs go on from the stored one.
    """
    ledger = StoredLedger(spark, location or run_dir(spark, "ledger_full_run"))
    ledger.run(_feed(spark, data_dir), start=read_table(spark, data_dir, "image_ledger"))
    return ledger.entries()


def new_content_metadata(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statistics of the images that a ledger run adds, also appended to the table in ``out_dir`` if given."""
    rows = L.new_content_metadata(read_table(spark, data_dir, "image_ledger"), _feed(spark, data_dir))
    if out_dir is not None:
        rows.write.mode("append").parquet(out_dir)
    return rows


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a site's deliveries leave the limits learned from its earlier weeks."""
    return drift.drift_alerts(_feed(spark, data_dir))


def harmonise_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries in the form of the labelled images."""
    return harmonise.harmonise_deliveries(_feed(spark, data_dir))


def leakage_safe_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A train/val/test assignment that keeps patients and identical images together."""
    return S.leakage_safe_split(metadata(spark, data_dir))


def patient_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A patient-grouped train/val/test assignment."""
    return S.patient_grouped_split(metadata(spark, data_dir))


def site_standardised_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brightness and contrast standardised within each site."""
    return S.site_standardised_profile(metadata(spark, data_dir))


def class_balanced_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Train images sampled to balance classes within each site."""
    return S.class_balanced_sample(metadata(spark, data_dir), seed)
