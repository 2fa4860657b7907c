"""Materialised derived tables.

Expensive derived tables (the image metadata) are built once per input and
stored as Parquet under the checkpoint root, keyed by a fingerprint of the
input files (names, sizes, modification times).  Later jobs over the same
input read the stored table; changed input gets a new key.  A build writes to
a private folder and renames it into place, so readers never see a partial
table and a concurrent build simply loses the race.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pixaudit.session import checkpoint_root


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system ``path`` names."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and working folder, the same from wherever a job is started."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    return fs.makeQualified(hpath).toString()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths``: names, sizes and modification times."""
    h = hashlib.sha1()
    for path in paths:
        fs, hpath, _ = _hadoop_fs(spark, path)
        it = fs.listFiles(hpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:20]


def code_digest(modules: list[str]) -> str:
    """Digest of the source of the modules that compute a derived table."""
    import importlib

    h = hashlib.sha1()
    for m in modules:
        mod = importlib.import_module(m)
        with open(mod.__file__, "rb") as f:
            h.update(f.read())
    return h.hexdigest()[:12]


def stored_table(spark: SparkSession, name: str, inputs: list[str],
                 build: Callable[[], DataFrame], code: list[str] | None = None, partition: str | None = None) -> DataFrame:
    """Read table ``name`` derived from ``inputs``, building and storing it first if needed.

    The key covers the input files and, through ``code``, the modules that
    compute the table, so neither changed data nor changed code reads a stale
    copy.  ``partition`` names a text column that the files are laid out by.
    """
    root = checkpoint_root(spark)
    key = fingerprint(spark, inputs) + (f"-{code_digest(code)}" if code else "")
    final = os.path.join(root, "pixaudit", "tables", name, key)
    fs, fpath, jvm = _hadoop_fs(spark, final)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(final + "/_SUCCESS")):
        staging = os.path.join(root, "pixaudit", "staging", f"{name}-{uuid.uuid4().hex}")
        build().write.mode("overwrite").partitionBy(*([partition] if partition else [])).parquet(staging)
        fs.mkdirs(fpath.getParent())
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), fpath):
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(final + "/_SUCCESS")):
                raise RuntimeError(f"could not store derived table {name} at {final}")
    found = spark.read.parquet(final)
    if partition:  # folder names like 01 are text, not numbers
        types = T.StructType([T.StructField(f.name, T.StringType()) if f.name == partition else f for f in found.schema])
        found = spark.read.schema(types).parquet(final)
    return found
