"""The stored ledger: each run retries, registers, profiles and publishes as one step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.operators import ledger as L
from pixaudit.sources.versions import TableSet


class StoredLedger:
    """The ledger under ``location`` with the image statistics of its content.

    A run writes the statistics before it publishes the entries that rely on
    them, and both appear together.  A run that stops midway changes nothing.
    The failed attempts are remembered with their deliveries, so that the same
    deliveries never count as a new attempt.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.tables = spark, TableSet(spark, location)

    def _write(self, rows: DataFrame, name: str) -> tuple[str, DataFrame]:
        folder = self.tables.new_folder(name)
        rows.write.parquet(folder)
        return folder, self.spark.read.schema(rows.schema).parquet(folder)

    def _read(self, name: str) -> DataFrame:
        _, current = self.tables.latest()
        if not current:
            raise LookupError(f"no ledger yet under {self.tables.location}")
        return self.spark.read.parquet(*current[name])

    def entries(self) -> DataFrame:
        """Every entry as of the last run."""
        return self._read("entries")

    def metadata(self) -> DataFrame:
        """Image statistics per content, with the pipeline version that made them."""
        return self._read("metadata")

    def without_pixels(self) -> DataFrame:
        """Entries brought to a new version whose pixels no delivery held, so that their statistics are still to be made."""
        return self._read("without_pixels")

    def run(self, feed: DataFrame, start: DataFrame, version: int = L.CURRENT_VERSION) -> None:
        """Apply the deliveries to the stored ledger; the first run applies them to ``start``.

        Where another run publishes first, this one begins again from what that one left.
        """
        _, deliveries = self._write(L.keyed_deliveries(feed), "deliveries")
        while not self._attempt(feed, deliveries, start, version):
            pass

    def _attempt(self, feed: DataFrame, deliveries: DataFrame, start: DataFrame, version: int) -> bool:
        number, current = self.tables.latest()
        before = self.spark.read.parquet(*current["entries"]) if current else start
        tried = self.spark.read.parquet(*current["tried"]) if current else None
        matches_folder, matches = self._write(L.retry_matches(before, deliveries, tried=tried), "tried")
        entries_folder, entries = self._write(L.apply_deliveries(before, deliveries, matches, version), "entries")

        up_to_date = L.known_content(before).where(F.col("pipeline_version") >= version)
        if current:  # entries still without statistics are tried again
            up_to_date = up_to_date.join(self.spark.read.parquet(*current["without_pixels"]), L.CONTENT_KEY, "left_anti")
        due = L.known_content(entries).join(up_to_date.select(*L.CONTENT_KEY), L.CONTENT_KEY, "left_anti")
        metadata_folder, metadata = self._write(
            L.content_metadata(due, deliveries, feed).withColumn("pipeline_version", F.lit(version).cast("long")), "metadata")
        missing_folder, _ = self._write(due.join(metadata.select(*L.CONTENT_KEY), L.CONTENT_KEY, "left_anti")
                                        .select("entry_id", *L.CONTENT_KEY, "source_uris"), "without_pixels")
        return self.tables.publish(number + 1, {
            "entries": [entries_folder], "without_pixels": [missing_folder],
            "tried": [*current.get("tried", []), matches_folder], "metadata": [*current.get("metadata", []), metadata_folder]})
