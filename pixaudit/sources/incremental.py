"""A derived table that follows its sources: only new and changed ones are read again.

A source is a file with its modification time and length.  Each refresh writes
the rows of the sources that are due to a folder of its own and publishes it
together with the list of sources (:mod:`pixaudit.sources.versions`).  Rows of
a source that changed or disappeared stay in their files; on reading, only
those count that come from the source's last run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixaudit.sources.versions import TableSet

SOURCES = "path string, modified timestamp, length long, run long, reason string"


class FollowingTable:
    """The derived rows under ``location``, partitioned by ``partition``."""

    def __init__(self, spark: SparkSession, location: str, partition: str = "split"):
        self.spark, self.partition = spark, partition
        self.tables = TableSet(spark, location)

    def _sources(self, current: dict) -> DataFrame:
        return self.spark.read.schema(SOURCES).parquet(current["sources"]) if current else self.spark.createDataFrame([], SOURCES)

    def refresh(self, sources: DataFrame, derive: Callable[[DataFrame], DataFrame]) -> int:
        """Bring the table in line with ``sources`` (``path``, ``modified``, ``length``); returns how many were read.

        ``derive`` turns the sources that are due into rows with their ``path``.
        A row with a ``reject_reason`` rejects its source: none of its rows
        count, and it is read again only after a change.  Where another job
        publishes first, the refresh starts again from what that one left.
        """
        while True:
            number, current = self.tables.latest()
            known, run = self._sources(current), number + 1
            last = known.select("path", F.struct("modified", "length").alias("last"), "run", "reason")
            listing = self.tables.new_folder("listings")
            (sources.select("path", "modified", "length").dropDuplicates(["path"]).join(last, "path", "left")
             .withColumn("due", ~F.struct("modified", "length").eqNullSafe(F.col("last"))).drop("last").write.parquet(listing))
            listed = self.spark.read.schema(f"{SOURCES}, due boolean").parquet(listing)
            n_listed, n_due = listed.agg(F.count("*"), F.count_if("due")).first()
            if not n_due and n_listed == known.count():
                return 0
            content = {"rows": list(current.get("rows", [])), "schema": current.get("schema")}
            state = listed.drop("due")
            if n_due:
                folder = f"{self.tables.location}/rows/part={uuid.uuid4().hex}"
                due = listed.where("due")
                rows = derive(due.select("path", "modified", "length")).withColumn("run", F.lit(run).cast("long"))
                if "reject_reason" not in rows.columns:
                    rows = rows.withColumn("reject_reason", F.lit(None).cast("string"))
                rows.write.partitionBy(self.partition).parquet(folder)
                content = {"rows": [*content["rows"], folder], "schema": rows.schema.json()}
                reasons = (self._read(content, [folder]).where("reject_reason is not null")
                           .groupBy("path").agg(F.min("reject_reason").alias("reason")))
                state = listed.where("not due").drop("due").union(
                    due.select("path", "modified", "length", F.lit(run).cast("long").alias("run")).join(reasons, "path", "left")
                    .select(state.columns))
            content["sources"] = self.tables.new_folder("sources")
            state.write.parquet(content["sources"])
            if self.tables.publish(run, content):
                return n_due

    def _read(self, content: dict, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(content["schema"])).add("part", T.StringType())
        rows = self.spark.read.schema(schema).option("basePath", f"{self.tables.location}/rows").parquet(*folders)
        # An empty partition value is stored as a missing one.
        return rows.withColumn(self.partition, F.coalesce(self.partition, F.lit(""))).drop("part")

    def sources(self) -> DataFrame:
        """Every source, with the run that read it last and the reason if it was rejected."""
        return self._sources(self.tables.latest()[1])

    def rows(self) -> DataFrame:
        """The derived rows as last published, each with its ``path`` and ``run``."""
        _, current = self.tables.latest()
        if not current or not current["rows"]:
            raise LookupError(f"nothing derived yet under {self.tables.location}")
        accepted = self._sources(current).where("reason is null").select("path", "run")
        return self._read(current, current["rows"]).drop("reject_reason").join(accepted, ["path", "run"], "left_semi")
