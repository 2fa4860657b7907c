"""Tables that change together, published as a whole.

A table set is a folder.  Every write goes to a new folder inside it, and files
once written are never changed.  What belongs to the set is named by one small
JSON file per version, in ``published``.  A version appears by renaming its
finished file to the next number, which fails if another job was faster.  So
readers see one whole version at any time, and a job that stops midway leaves
the last one as it was.  The file system must rename files in one step, as
HDFS and local disks do.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from pixaudit.sources.stored import _hadoop_fs


class TableSet:
    """The versions of the tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self._published = f"{self.location}/published"

    def latest(self) -> tuple[int, dict]:
        """Number and content of the last published version; 0 and nothing before the first."""
        fs, folder, _ = _hadoop_fs(self.spark, self._published)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        numbers = [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]
        if not numbers:
            return 0, {}
        path = f"{self._published}/{max(numbers):08d}.json"
        return max(numbers), json.loads(self.spark.read.text(path, wholetext=True).first()[0])

    def new_folder(self, name: str) -> str:
        """Where to write a table of the next version."""
        return os.path.join(self.location, name, uuid.uuid4().hex)

    def publish(self, number: int, content: dict) -> bool:
        """Make ``content`` version ``number``; False if another job has taken that number."""
        draft = f"{self.location}/drafts/{uuid.uuid4().hex}.json"
        fs, draft_path, jvm = _hadoop_fs(self.spark, draft)
        _, folder, _ = _hadoop_fs(self.spark, self._published)
        out = fs.create(draft_path, False)
        out.write(json.dumps(content).encode())
        out.close()
        fs.mkdirs(folder)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(folder, f"{number:08d}.json"))
        try:
            context.rename(fs.makeQualified(draft_path), target, options)
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise
            return False
        return True
