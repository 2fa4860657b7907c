"""The text operators over the stored tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one DataFrame over whole
tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixaudit.llm import (best_position, bpe, decontaminate, language_model, maxscore, near_join, quality, setsketch,
                          site_style, token_counts, toxicity, url_filter)
from pixaudit.llm.frames import tokenizer_file
from pixaudit.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def in_fold(doc_id: str, folds: int) -> Column:
    """Whether a document is in fold 0 of ``folds``, dealt by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode(_documents(spark, data_dir), path).drop("text")
    return bpe.decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    documents = _documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~in_fold("doc_id", 5))
    model = quality.train(documents, labels)
    return documents.select("doc_id", in_fold("doc_id", 5).alias("held_out"), quality.score(model, F.col("text")).alias("score")
                            ).withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every vector whose id is divisible by 50."""
    return maxscore.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside the held-out tenth."""
    return language_model.score(_documents(spark, data_dir), ~in_fold("doc_id", 10))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the share they hold."""
    documents = _documents(spark, data_dir)
    leaks = decontaminate.find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return (documents.select("doc_id", decontaminate.text_key(F.col("text")).alias("text_key")).join(leaks, "text_key")
            .select("doc_id", "item_id", "coverage"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return site_style.extract(read_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every toxicity category for every document, and whether it is to be rejected."""
    documents = _documents(spark, data_dir)
    model = toxicity.train(documents, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return (documents.select("doc_id", toxicity.predict(model, F.col("text")).alias("p")).select("doc_id", "p.*")
            .withColumn("is_toxic", F.col("toxic") >= 0.5))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number of near copies of every document."""
    return near_join.join(_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hang together over shared word 4-grams, and which one of each component to keep."""
    return setsketch.components(_documents(spark, data_dir))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that lexically match each benchmark item best."""
    return best_position.search(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
