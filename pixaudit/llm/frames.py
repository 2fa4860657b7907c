"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pixaudit.session import checkpoint_root


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_batches(df: DataFrame, rows: int = 1_000) -> DataFrame:
    """``df``, with its session set to hand Python at most ``rows`` rows at once.

    A row here is a whole document; Spark's usual 10,000 of them take hundreds
    of megabytes in every worker.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= rows:
        conf.set(key, str(rows))
    return df


def read_file(path: str) -> bytes:
    """The bytes of a small model file of the machine that plans the job; tasks get them with their code."""
    with open(path, "rb") as f:
        return f.read()


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later stages then start from files that survive a lost executor.
    """
    spark: SparkSession = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "pixaudit", "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give the memory that this Python process has freed back to the system.

    Spark keeps its Python workers for later tasks, and without this each of
    them also keeps the most that any earlier task has used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)


def slices(texts: list[str], chars: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive runs of ``texts`` of about ``chars`` characters, so that working memory stays bounded."""
    run: list[str] = []
    size = 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run
