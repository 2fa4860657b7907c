"""Session helpers: a configured SparkSession and durable scratch locations.

Durable job state (stream checkpoints, lineage cuts, materialised helper
tables) lives under the folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is absent and Spark runs in local mode does the library
pick a fresh folder of its own; on a cluster it refuses to guess.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "pixaudit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job state.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).  If
    neither is set and the master is local, a fresh folder is made once per
    session and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        key = sc.applicationId
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="pixaudit-")
        root = _LOCAL_ROOT[key]
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable per-job folder under the checkpoint root.

    The folder is keyed by the job name and its input locations, so rerunning a
    job on the same inputs resumes its own checkpoint, while a job over other
    inputs never sees it.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "pixaudit", job, digest)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (outputs that a run replaces)."""
    return os.path.join(checkpoint_root(spark), "pixaudit", job, f"run-{uuid.uuid4().hex}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per SparkContext.

    Pandas UDFs and Arrow functions defined here are pickled by reference, so
    executors must import ``pixaudit``.  In local mode, when no installed copy
    exists, a zip of the package is added with ``addPyFile``.  On a cluster the
    package must be installed on the workers or passed with ``--py-files``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    _SHIPPED.add(key)
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("pixaudit")
    site = spec is not None and "site-packages" in (spec.origin or "")
    if site:
        return
    out = os.path.join(tempfile.mkdtemp(prefix="pixaudit-pkg-"), "pixaudit.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
