"""Prepare a document corpus for training a language model.

Five stages run one after another: toxic documents go, low-quality documents
go, one document of each group of near copies stays, documents that hold
benchmark items go, and what is left is encoded.  Every stage writes its
result as Parquet under the shared checkpoint folder, and the next one reads
it there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.llm import bpe, decontaminate, near_join, quality, toxicity
from pixaudit.llm.frames import stored, text_batches, tokenizer_file
from pixaudit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is less likely than not."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.predict(model, F.col("text"))["toxic"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score at least the quality threshold."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.score(model, F.col("text")) >= quality.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of those that repeat id and text."""
    copies = near_join.join(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold less than half of every benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks, decontaminate.text_key(docs["text"]) == leaks["text_key"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the packed token ids and their number."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


BATCH_ROWS = 250  # documents handed to Python at once; the stages share one executor's memory

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded corpus made from the table ``documents`` of ``data_dir``."""
    docs = text_batches(read_table(spark, data_dir, "documents"), BATCH_ROWS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
